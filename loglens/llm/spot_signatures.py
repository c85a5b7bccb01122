"""Document fingerprints from spot signatures, with DataFrame functions only.

Common words are spread evenly over a text.  Each run of them anchors a signature: the
chain of the next two content words.  A text's fingerprint is the set of its signatures,
so it follows the prose and not the boilerplate between.  Texts without common words are
fingerprinted by all their word pairs.

Fingerprints are compared by Jaccard similarity.  Sets whose sizes differ too much can't be
similar, so the search for similar pairs looks only within neighbouring bands of set size.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.sources.tables import read_table

SIMILARITY = 0.8
RANGES = 20_000
"""Ranges of doc_id, at most, in which each document is put beside the next one."""

#: Common words of English, German, French and Spanish.
ANCHORS = "the of and to is der die das den und le la les de et el los que en un"


def with_signatures(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add the distinct signatures of a text as an array of integers; null counts as empty.

    A signature is a hash of the two content words after a run of common words, with any
    common words between the two.  Columns are added step by step, so each is computed once.
    """
    common = f"(?:{'|'.join(ANCHORS.split())}) "
    chain = f"(?!{common})([^ ]+ (?:{common})*+[^ ]*)"  # possessive, or long runs of common words exhaust the stack
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    words = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    spots = F.regexp_extract_all("_words", F.lit(f" {common[:-1]}(?= {chain})"), F.lit(1))
    pairs = F.regexp_extract_all("_words", F.lit("(?<= )(?=([^ ]+ [^ ]*))"), F.lit(1))
    found = texts.withColumn("_words", words).withColumn("_spots", spots)
    found = found.withColumn("_spots", F.when(F.size("_spots") > 0, F.col("_spots")).otherwise(pairs))
    hashes = F.array_sort(F.array_distinct(F.transform("_spots", lambda c: F.hash(c))))
    return found.withColumn(name, hashes).drop("_words", "_spots")


def as_text(prints: Column) -> Column:
    """A fingerprint as one string."""
    return F.array_join(prints.cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints, 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(shared, F.size(a) + F.size(b) - shared), F.lit(1.0))


def similar_pairs(prints: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b, likeness) of distinct fingerprints that are similar enough, a < b.

    ``prints`` has ``fingerprint``, an array as ``with_signatures`` makes it.  ``a`` and ``b`` are
    the fingerprints as text; documents with the same one are its class.  Two similar sets
    share one of their rarest signatures, and their sizes lie in the same or the next band.
    """
    sets = prints.select("fingerprint").distinct().withColumn("id", as_text(F.col("fingerprint")))
    size = F.size("fingerprint")
    entries = sets.select("id", size.alias("size"), F.explode("fingerprint").alias("spot"))
    often = entries.groupBy("spot").agg(F.count(F.lit(1)).alias("sets"))
    order = Window.partitionBy("id").orderBy("sets", "spot")
    rare = entries.join(often, "spot").withColumn("place", F.row_number().over(order))
    rare = rare.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + 1)
    band = F.floor(F.log("size") / -math.log(similarity))
    rare = rare.select("id", "spot", "size", band.alias("band"))
    near = rare.select("id", "spot", "size", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"))
    a, b = rare.alias("a"), near.alias("b")
    fits = F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * similarity - 1e-9
    pairs = a.join(b, (F.col("a.spot") == F.col("b.spot")) & (F.col("a.band") == F.col("b.band")) & (F.col("a.id") < F.col("b.id")) & fits)
    pairs = pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    first, second = (sets.select(F.col("id").alias(n), F.col("fingerprint").alias(f"{n}_set")) for n in "ab")
    pairs = pairs.join(first, "a").join(second, "b").withColumn("likeness", likeness(F.col("a_set"), F.col("b_set")))
    return pairs.where(F.col("likeness") >= similarity - 1e-9).select("a", "b", "likeness")


def beside_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with ``next_<column>``: the columns of the next lower doc_id.

    The lowest doc_id is followed by the highest.  Documents are ordered within ranges of
    doc_id, never in one task; the highest one of each range also visits the range above.
    Rows with one doc_id follow each other in any order; a null doc_id comes last.
    """
    spark = docs.sparkSession
    parts = min(RANGES, max(1, docs.count() // 200))
    steps = F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], F.lit(10 * parts))
    inner = docs.agg(steps.alias("steps")).first().steps or [0]
    splits = sorted({-math.inf, *map(float, inner), math.inf})
    placer = Bucketizer(splits=splits, inputCol="_id", outputCol="_part")
    docs = placer.transform(docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))))
    docs, part = docs.drop("_id"), F.col("_part").cast("long")
    tops = docs.groupBy(part.alias("part")).agg(F.max("doc_id").alias("doc_id")).collect()  # RANGES rows at most
    tops = sorted((r.part, r.doc_id) for r in tops)
    visits = [(tops[i - 1][1], tops[i][0]) for i in range(1, len(tops))] + [(top, tops[0][0]) for _, top in tops[-1:]]
    visits = spark.createDataFrame(visits, "top long, host long")
    visit = F.broadcast(visits.groupBy("top").agg(F.collect_set("host").alias("hosts")))
    home = F.struct(F.lit(False).alias("guest"), part.alias("part"))
    guests = F.transform(F.coalesce("hosts", F.array().cast("array<long>")), lambda h: F.struct(F.lit(True).alias("guest"), h.alias("part")))
    kept = [c for c in docs.columns if c != "_part"]
    placed = docs.join(visit, docs.doc_id == visit.top, "left").select(
        *kept, F.explode(F.concat(F.array(home), guests)).alias("seat")
    )
    order = Window.partitionBy("seat.part").orderBy("seat.guest", F.desc_nulls_last("doc_id"))
    lead = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return placed.select(*kept, "seat", *lead).where("not seat.guest").drop("seat")


def fingerprint_stability(docs: DataFrame) -> DataFrame:
    """How far fingerprints follow a text through an edit, and how far they tell texts apart.

    The last third of each text is replaced by the beginning of the next document, by
    descending doc_id.  Returns doc_id, n_chars, the SHA-256 of the edited text, both
    fingerprints, the likeness of the two, and the likeness to the next document's.  Null
    texts count as empty.  Texts without words all have the same fingerprint.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = beside_next(with_signatures(texts, "text", "spots"), ["text", "spots"])
    count = F.length("text")
    cut = F.floor(count / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), count - cut), F.substring("next_text", F.lit(1), cut))
    found = texts.select("doc_id", count.cast("long").alias("n_chars"), edited.alias("edited"), "spots", "next_spots")
    found = with_signatures(found, "edited", "edited_spots")
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("spots")).alias("fingerprint"),
        as_text(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_stability(read_table(spark, data_dir, "documents"))
