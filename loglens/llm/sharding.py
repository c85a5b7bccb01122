"""Packs documents into shards that are level in bytes, tokens and rows at once.

Equal texts form a group and stay together; only a group that is larger than a whole shard
is split.  Large groups are packed one by one.  The others are hashed into a bounded number of
bundles, so the packing itself works on a table of a few thousand rows however many documents
there are.
Each bundle goes to the shard whose free capacity points most in the bundle's direction,
that is, where the dot product of the two vectors is highest.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.session import checkpoint_dir
from loglens.sources.tables import read_table

SHARDS = 40
BUNDLES = 4096
PARTS = 16
"""A group that holds 1 / PARTS of a shard in bytes, tokens or rows is a bundle of its own."""
ROW_BYTES = 16
_MEASURES = ["size", "tokens", "rows"]


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; items are rows of (bytes, tokens, rows)."""
    items = items / np.maximum(items.sum(axis=0), 1)
    free = np.full((shards, items.shape[1]), 1 / shards)
    placed = np.zeros(len(items), np.int64)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        fits = (free >= items[i]).all(axis=1)
        score = free @ items[i]
        placed[i] = np.argmax(np.where(fits, score, -np.inf) if fits.any() else score)
        free[placed[i]] -= items[i]
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) per document.

    ``size`` is the text's UTF-8 bytes plus 16; a null text counts as an empty one.
    ``slot`` numbers a shard's rows from 0 without gaps, by bundle and then by doc_id.
    Repeated rows each get a slot of their own.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        (F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1).cast("long").alias("tokens"),
        F.lit(1).cast("long").alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    ).checkpoint()
    sums = [F.sum(m).alias(m) for m in _MEASURES]
    total = rows.agg(*sums).first()
    # At most 3 * shards * PARTS groups can pass this bound.
    share = F.greatest(*[F.col(m) * shards / (total[m] or 1) for m in _MEASURES])
    heavy = rows.groupBy("group").agg(*sums).withColumn("share", share).where(F.col("share") * PARTS > 1).collect()
    pieces, first = [], BUNDLES
    for r in sorted(heavy, key=lambda r: r.group):
        # One that fills a shard is dealt out in pieces small enough to level the others.
        parts = 1 if r.share <= 1 or r.rows == 1 else math.ceil(r.share * PARTS)
        pieces.append((r.group, first, parts))
        first += parts
    pieces = spark.createDataFrame(pieces, "group long, first long, parts long")
    bundle = F.coalesce(
        F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.pmod("group", F.lit(BUNDLES).cast("long"))
    )
    rows = rows.join(F.broadcast(pieces), "group", "left").withColumn("bundle", bundle)

    bundles = sorted(rows.groupBy("bundle").agg(*sums).collect(), key=lambda r: r.bundle)
    placed = pack(np.array([[r[m] for m in _MEASURES] for r in bundles], float).reshape(-1, 3), shards)
    used, places = [0] * shards, []
    for r, shard in zip(bundles, placed.tolist(), strict=True):
        places.append((r.bundle, shard, used[shard]))
        used[shard] += r.rows
    places = spark.createDataFrame(places, "bundle long, shard int, before long")
    order = Window.partitionBy("bundle").orderBy("doc_id", "text_crc32")
    return rows.join(F.broadcast(places), "bundle").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.row_number().over(order) - 1).alias("slot")
    )


def level_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with shards level in bytes."""
    return assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
