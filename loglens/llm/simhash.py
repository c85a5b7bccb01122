"""Near duplicates by SimHash, found through an index of fingerprint bytes.

Fingerprints that differ in at most three bits agree in at least five of their eight
bytes.  The index posts every fingerprint under 14 sets of four byte positions, chosen
so that any five positions contain one of them.  Fingerprints that meet there have their
shared bytes counted; those that share five or more are compared bit by bit.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loglens.llm.batches import annotate
from loglens.llm.components import connected_components
from loglens.session import checkpoint_dir
from loglens.sources.tables import read_table

SHINGLE = 3
MAX_BITS = 3
SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    line = b" ".join(words)
    ends = [n - 1 for n in accumulate([len(w) + 1 for w in words])]
    starts = [0, *[n + 1 for n in ends[: len(ends) - size]]]
    hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends[size - 1 :], strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        part = hashes[i : i + _BLOCK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keep: list[str], shingle: int = SHINGLE) -> DataFrame:
    """Per document ``row`` (the kept columns) and ``fingerprint``, a signed long."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))]

    return annotate(docs, compute, "fingerprint long", keep)


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``fingerprint`` values that differ in few bits (up to three)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees to find fingerprints up to three bits apart")
    masks = [sum(255 << 8 * i for i in c) for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    posts = prints.select("fingerprint").distinct().select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("places", "bytes"),
    )
    left, right = (posts.withColumnRenamed("fingerprint", n) for n in "ab")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum(F.when(differ.bitwiseAND(F.lit((255 << 8 * i) - ((1 << 64) if i == 7 else 0))) == 0, 1).otherwise(0) for i in range(8))
    return (
        left.join(right, ["places", "bytes"])
        .where((F.col("a") < F.col("b")) & (shared >= 8 - max_bits) & (F.bit_count(differ) <= max_bits))
        .select("a", "b")
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest doc_id that links reach.  Texts without words (null
    or empty) have fingerprint 0 and are linked like any other.  Repeated rows each give a
    row.  A null doc_id never names a component, unless the component has no other.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, ["doc_id"], shingle).select("row.doc_id", "fingerprint").checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(close_fingerprints(prints, max_bits))
    named = first.join(groups, first.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group: the one with the smallest doc_id, with all its columns.

    A null doc_id comes last.  If rows of the group repeat that doc_id, one of them stays.
    """
    checkpoint_dir(docs.sparkSession)
    source = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    prints = fingerprints(source, ["doc_id", "version"], shingle).select("row.*", "fingerprint").checkpoint()
    groups = connected_components(close_fingerprints(prints, max_bits))
    # Groups go by fingerprint: a doc_id may be null or stand for several texts.
    alike = prints.groupBy("fingerprint", "doc_id", "version").agg(F.count(F.lit(1)).alias("rows"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version", "rows")
    first = alike.groupBy("fingerprint").agg(F.min(order).alias("first"))
    named = first.join(groups, first.fingerprint == groups.node, "left")
    kept = named.groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select("first.*").checkpoint()
    once, often = (kept.where(c).select("doc_id", "version") for c in ("rows = 1", "rows > 1"))

    def chosen(rows: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(rows["doc_id"]) & (F.xxhash64(docs["text"]) == rows["version"])
        return docs.join(rows, same, "left_semi")

    if often.isEmpty():
        return chosen(once)
    return chosen(once).union(chosen(often).dropDuplicates(["doc_id", "text"]))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
