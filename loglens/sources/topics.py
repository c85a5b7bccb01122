"""Decoding topic messages.

The message tables hold what a topic delivers: ``topic_partition``,
``msg_offset``, ``arrival_ts`` and a text ``msg_value``.  Arrival order is
(arrival_ts, topic_partition, msg_offset); every ordered job uses that key.  JSON
values are parsed once into a VARIANT, and fields are read from it by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.exprs import DIGITS13_PATTERN, INTEGER_PATTERN, is_json_object, json_doc, plain_split

ARRIVAL_ORDER = ["arrival_ts", "topic_partition", "msg_offset"]


def arrival_order() -> list[Column]:
    return [F.col(c) for c in ARRIVAL_ORDER]


def arrival_block(unit: str = "hour") -> Column:
    """A block column for ordered scans over arrival order (see ``operators.scan``)."""
    return F.date_trunc(unit, F.col("arrival_ts"))


def micro_batch_start(seconds: int = 5) -> Column:
    """Start of the ``seconds``-long arrival interval, aligned to the epoch."""
    micros = F.unix_micros(F.col("arrival_ts"))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def with_json(records: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed value, a VARIANT) and ``is_obj`` (it is a JSON object)."""
    doc = json_doc("msg_value")
    return records.withColumn("doc", doc).withColumn("is_obj", is_json_object(F.col("doc")))


def _int_field(parts: Column, i: int) -> Column:
    t = F.get(parts, i)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def decode_ad_clicks(records: DataFrame) -> DataFrame:
    """Valid ad clicks: ``epoch_ms province city user_id ad_id`` split on single spaces.

    Exactly five fields, a 13-digit time and integer ids; everything else is
    dropped.  Adds the click's UTC ``day`` and keeps the message coordinates.
    """
    parts = plain_split(F.col("msg_value"), " ")
    decoded = records.select(
        "topic_partition",
        "msg_offset",
        "arrival_ts",
        F.size(parts).alias("__n"),
        F.get(parts, 0).alias("__ms"),
        F.get(parts, 1).alias("province"),
        F.get(parts, 2).alias("city"),
        _int_field(parts, 3).alias("user_id"),
        _int_field(parts, 4).alias("ad_id"),
    )
    valid = decoded.where(
        (F.col("__n") == 5) & F.col("__ms").rlike(DIGITS13_PATTERN) & F.col("user_id").isNotNull() & F.col("ad_id").isNotNull()
    )
    return valid.select(
        "topic_partition",
        "msg_offset",
        "arrival_ts",
        F.col("__ms").cast("bigint").alias("epoch_ms"),
        "province",
        "city",
        "user_id",
        "ad_id",
        F.to_date(F.timestamp_millis(F.col("__ms").cast("bigint"))).alias("day"),
    )


def encode_messages(df: DataFrame, key_cols: list[str], topic: str | None = None) -> DataFrame:
    """Rows as keyed JSON messages: ``key`` joins the key columns with ``|``, ``value``
    is the whole row as JSON, and ``topic`` names the destination when given.

    The result has the column names a broker sink expects (``key``, ``value``,
    ``topic``); a file sink can write the ``value`` column as text.
    """
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])
    out = df.select(key.alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))
    return out.withColumn("topic", F.lit(topic)) if topic else out
