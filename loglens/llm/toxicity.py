"""Predicts how toxic a text is, as a grade from 0 (clean) to 2 (severe).

A cumulative-link model: one weight per word, shared by all grades, and one threshold per
step from a grade to the next.  The chance to pass each threshold is logistic, and their
sum is the expected severity.  Features are the distinct words of a text, and the beginnings
of words, that stand out in toxic documents; beginnings catch inflected forms.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.batches import Words, annotate, stems, word_chunks
from loglens.session import checkpoint_dir
from loglens.sources.tables import read_table

TRAINING_ROWS = 20_000
"""Labelled documents that the model is fitted on, about: more are thinned by hash."""
FEATURES = 4_096
MIN_SHARE = 0.02
"""Share of the toxic documents that must hold a feature; a family of copies has less."""
RATIO = 4
"""How many times as common in toxic documents as in clean ones a feature must be."""
THRESHOLD = 0.5
STEMS = (4, 5, 6, 7, 8, 10)
"""Bytes of a word's beginning that are features too."""
_SLOTS = 20


class Model(NamedTuple):
    words: np.ndarray  #: sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray
    slots: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _features(chunk: Words) -> np.ndarray:
    """One row of feature hashes for each word, then for each size of beginning."""
    return np.stack([chunk.hashes, *stems(chunk, STEMS)])


def _distinct_features(texts: pa.Array) -> list[pa.Array]:
    out = []
    for chunk in word_chunks(texts):
        signed = _features(chunk).view(np.int64)
        out += [np.unique(signed[:, a:b]) for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:], strict=True)]
    return [pa.array(out, pa.list_(pa.int64()))]


def fit(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: int, steps: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for a sparse 0/1 matrix given by its (row, column) entries."""
    levels = np.arange(2)
    passed = (grades[:, None] > levels).astype(float)
    balance = np.where(grades > 0, 0.5 / max((grades > 0).sum(), 1), 0.5 / max((grades == 0).sum(), 1))[:, None]
    weights, thresholds = np.zeros(features), np.array([1.0, 2.0])
    moments = [np.zeros(features + 2), np.zeros(features + 2)]
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[columns], minlength=len(grades))
        error = balance * (_sigmoid(margin[:, None] - thresholds) - passed)
        slope = np.bincount(columns, error.sum(axis=1)[rows], minlength=features) + 1e-5 * weights
        slope = np.concatenate([slope, -error.sum(axis=0)])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = 0.1 * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, thresholds = weights - move[:features], np.sort(thresholds - move[features:])
    return weights, thresholds


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Labels say whether, not how much.  A toxic document is graded severe if it holds more
    telling words for its length than half of the toxic ones.  Null labels and texts are
    left out.  Without both kinds of label the model calls everything clean.
    """
    checkpoint_dir(docs.sparkSession)
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.checkpoint()
    thin = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(max(labels.count(), 1))) < rows
    few = F.broadcast(labels.where(thin))  # about ``rows`` pairs of numbers
    chosen = docs.where("text is not null").select("doc_id", "text").join(few, "doc_id")
    seen = annotate(chosen, _distinct_features, "words array<long>", ["doc_id", "toxic"]).checkpoint()
    sizes = {r.toxic: r.n for r in seen.groupBy("row.toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = F.col("toxic_docs") / max(sizes.get(1, 0), 1), F.col("clean_docs") / max(sizes.get(0, 0), 1)
    share = (F.col("toxic_docs") + F.col("clean_docs")) / max(sum(sizes.values()), 1)
    spread = F.sqrt(share * (1 - share) * (1 / max(sizes.get(1, 0), 1) + 1 / max(sizes.get(0, 0), 1))) + 1e-9
    pairs = seen.select("row.doc_id", "row.toxic", F.explode("words").alias("word"))
    words = pairs.groupBy("word").agg(
        F.sum("toxic").alias("toxic_docs"), F.sum(1 - F.col("toxic")).alias("clean_docs")
    ).withColumn("stands_out", (toxic - clean) / spread)
    telling = words.where((toxic >= MIN_SHARE) & (F.col("stands_out") > 5) & (toxic > RATIO * clean))
    telling = [r.word for r in telling.orderBy(F.desc("stands_out"), "word").limit(FEATURES).collect()]
    features = np.sort(np.array(telling, np.int64).view(np.uint64))
    slots = np.zeros(1 << _SLOTS, bool)
    slots[features >> np.uint64(64 - _SLOTS)] = True
    if not len(features) or not sizes.get(0):
        return Model(features[:0], np.zeros(0), np.array([60.0, 60.0]), slots)
    inside = F.array_intersect("words", F.array(*map(F.lit, telling)))
    table = seen.select("row.toxic", F.size("words").alias("n"), inside.alias("words")).toArrow()
    found = table["words"].combine_chunks()
    owners = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
    columns = np.searchsorted(features, found.flatten().to_numpy().view(np.uint64))
    marked = table["toxic"].to_numpy() > 0
    density = np.bincount(owners, minlength=len(found)) / np.maximum(table["n"].to_numpy(), 1)
    grades = np.where(marked, 1 + (density > np.median(density[marked])), 0)
    return Model(features, *fit(owners, columns, grades, len(features)), slots)


def grade(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Per document ``row`` (the kept columns), ``severity`` (0 to 2) and ``toxic``.

    ``toxic`` means an expected severity of at least 0.5.  Whole texts count; each word
    counts once.  Null and empty texts have no features.  Every input row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        known, severity = shared.value, []
        for chunk in word_chunks(texts):
            rows = len(chunk.bounds) - 1
            found = _features(chunk).ravel()
            at = np.flatnonzero(known.slots[found >> np.uint64(64 - _SLOTS)])
            place = np.minimum(np.searchsorted(known.words, found[at]), max(len(known.words) - 1, 0))
            hit = known.words[place] == found[at] if len(at) else np.zeros(0, bool)
            row = np.searchsorted(chunk.bounds, at[hit] % max(len(chunk.hashes), 1), "right") - 1
            pairs = np.unique(np.stack([row, place[hit]], axis=1), axis=0)
            margin = np.bincount(pairs[:, 0], known.weights[pairs[:, 1]], minlength=rows) if len(pairs) else np.zeros(rows)
            severity.append(_sigmoid(margin[:, None] - known.thresholds).sum(axis=1))
        return [pa.array(np.concatenate([np.zeros(0), *severity]))]

    return annotate(docs, compute, "severity double", keep).withColumn("toxic", F.col("severity") >= THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels"))
    return grade(docs, model, ["doc_id"]).select("row.doc_id", "severity", "toxic")
