"""Splits the ad-click stream into two groups of users, as for a two-way trial."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.labels import split_select
from loglens.sources.files import fresh_folder
from loglens.sources.tables import table_path
from loglens.sources.topics import decode_ad_clicks
from loglens.streaming.sources import topic_stream

GROUPS = ("even", "odd")


def label_clicks(records: DataFrame, labels: Sequence[str] = GROUPS) -> DataFrame:
    """Valid clicks of the chosen groups; users with an even id are ``even``, the rest ``odd``."""
    remainder = F.pmod("user_id", F.lit(2))
    chosen = split_select(decode_ad_clicks(records), {"even": remainder == 0, "odd": remainder == 1}, labels)
    return chosen.select("topic_partition", "msg_offset", F.get("labels", F.lit(0)).alias("label"), "epoch_ms", "user_id", "ad_id")


def split_clicks_by_parity(spark: SparkSession, data_dir: str, labels: Sequence[str] = GROUPS, output_dir: str | None = None) -> DataFrame:
    """Stream the clicks there are now into ``output_dir`` and read them back.

    A later call with the same folder goes on where this one ended.  The default is a new
    folder on shared storage.
    """
    output_dir = output_dir or fresh_folder(spark, "clicks-by-parity")
    table = table_path(data_dir, "{ad_click_records}")  # a pattern: a stream takes a table of one file only so
    clicks = label_clicks(topic_stream(spark, table), labels)
    writer = clicks.writeStream.format("parquet").option("checkpointLocation", f"{output_dir}/progress")
    writer.trigger(availableNow=True).start(f"{output_dir}/clicks").awaitTermination()
    return spark.read.schema(clicks.schema).parquet(f"{output_dir}/clicks")


# the same result in DuckDB SQL, used by the tests

SPLIT_CLICKS_BY_PARITY_SQL = """
WITH p AS (SELECT topic_partition, msg_offset, string_split(msg_value, ' ') AS t FROM ad_click_records)
SELECT topic_partition, msg_offset, CASE WHEN CAST(t[4] AS BIGINT) % 2 = 0 THEN 'even' ELSE 'odd' END AS label,
       CAST(t[1] AS BIGINT) AS epoch_ms, CAST(t[4] AS BIGINT) AS user_id, CAST(t[5] AS BIGINT) AS ad_id
FROM p WHERE len(t) = 5 AND regexp_full_match(t[1], '[0-9]{13}')
  AND regexp_full_match(t[4], '-?[0-9]+') AND regexp_full_match(t[5], '-?[0-9]+')
"""
