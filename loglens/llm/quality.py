"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed random index vector with one +1 and one -1.  A word's vector is the sum of
the index vectors of its neighbours, over all texts.  Words are hashed to ``SLOTS`` places, so
the vectors of a corpus of any size fit in memory, and rare words may share one.  Runs of
symbols are words too.

A document is the mean of its words' vectors, and the mean of the products of adjacent ones,
which tells repetition from prose.  Two layers turn that into a probability; a temperature, fitted
on rows that the network didn't learn from, makes it as sure as it is right.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.batches import WORD_BYTES, annotate, word_chunks
from loglens.sources.tables import read_table

SLOTS = 1 << 17
SIZE = 32
REACH = 2
"""Neighbours on each side that make up a word's vector."""
TRAINING_ROWS = 20_000
"""Labelled documents that the network learns from, about: more are thinned by hash."""
HIDDEN = 24
_BLOCK = 512
_STEP = 1 << 15

_SYMBOLS = np.array([33 <= b < 127 and not WORD_BYTES[b] for b in range(256)])


class Network(NamedTuple):
    vectors: np.ndarray  #: (slot, size)
    shift: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    bias: float
    temperature: float


def index_places() -> tuple[np.ndarray, np.ndarray]:
    """Where each slot's index vector has its +1 and its -1: two different places."""
    draw = np.random.default_rng(20)
    plus = draw.integers(0, SIZE, SLOTS)
    return plus, (plus + draw.integers(1, SIZE, SLOTS)) % SIZE


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, slot) of the words and runs of symbols of whole texts, in order."""
    for words, marks in zip(word_chunks(texts), word_chunks(texts, _SYMBOLS), strict=True):
        starts = np.concatenate([words.starts, marks.starts])
        order = np.argsort(starts, kind="stable")
        rows = np.searchsorted(words.offsets, starts[order], "right") - 1 + words.first_row
        yield rows, (np.concatenate([words.hashes, marks.hashes])[order] % np.uint64(SLOTS)).astype(np.int64)


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plus, minus = index_places()
    total = np.zeros(SLOTS * SIZE, np.int32)
    for batch in batches:
        for rows, slots in tokens(batch.column(0)):
            for start in range(0, len(slots), _STEP):
                for step in range(1, REACH + 1):
                    left = np.arange(start, min(start + _STEP, len(slots) - step))
                    left = left[rows[left] == rows[left + step]]
                    a, b = slots[left], slots[left + step]
                    for own, other in ((a, b), (b, a)):
                        np.add.at(total, own * SIZE + plus[other], 1)
                        np.add.at(total, own * SIZE + minus[other], -1)
    blocks = total.reshape(-1, _BLOCK * SIZE)
    used = np.flatnonzero(blocks.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([blocks[i].tobytes() for i in used], pa.binary())], names=["block", "sums"])


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch["block"].to_pylist(), batch["sums"], strict=True):
            total[block] = total.get(block, 0) + np.frombuffer(sums.as_buffer(), np.int32).astype(np.int64)
    sums = pa.array([s.tobytes() for s in total.values()], pa.binary())
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), sums], names=["block", "sums"])


def word_sums(docs: DataFrame) -> np.ndarray:
    """(slot, size): the sum of the index vectors of all neighbours of a slot's words."""
    parts = docs.select("text").mapInArrow(_count_neighbours, "block long, sums binary")
    found = parts.repartition("block").mapInArrow(_add_blocks, "block long, sums binary").toArrow()
    total = np.zeros((SLOTS // _BLOCK, _BLOCK * SIZE), np.int64)
    for block, sums in zip(found["block"].to_pylist(), found["sums"].to_pylist(), strict=True):
        total[block] = np.frombuffer(sums, np.int64)
    return total.reshape(SLOTS, SIZE)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of length 1, without the direction that all words share; unseen slots are zero."""
    sums = word_sums(docs).astype(np.float64)
    seen = sums.any(axis=1)
    for _ in range(2):
        sums[seen] /= np.maximum(np.linalg.norm(sums[seen], axis=1, keepdims=True), 1e-9)
        sums[seen] -= sums[seen].mean(axis=0) if seen.any() else 0
    return sums.astype(np.float32)


def pool(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """(text, 2 * size): the mean of the words' vectors and of the products of adjacent ones."""
    sums, counts = np.zeros((len(texts), 2 * SIZE)), np.zeros(len(texts))
    for rows, slots in tokens(texts):
        for start in range(0, len(slots), _STEP):
            own, part = rows[start : start + _STEP], vectors[slots[start : start + _STEP + 1]]
            after = rows[start + 1 : start + _STEP + 1] == own[: len(part) - 1]
            both = np.zeros((len(own), 2 * SIZE))
            both[:, :SIZE] = part[: len(own)]
            both[: len(part) - 1, SIZE:] = part[:-1] * part[1:] * after[:, None] * SIZE
            first = np.flatnonzero(np.diff(own, prepend=-1))
            sums[own[first]] += np.add.reduceat(both, first)
            counts += np.bincount(own, minlength=len(texts))
    return sums / np.maximum(counts, 1)[:, None]


def _logits(net: Network, pooled: np.ndarray) -> np.ndarray:
    hidden = np.tanh((pooled - net.shift) / net.scale @ net.first + net.first_bias)
    return hidden @ net.second + net.bias


def _sure(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def fit(vectors: np.ndarray, pooled: np.ndarray, labels: np.ndarray, rounds: int = 60) -> Network:
    """Fit both layers to four fifths of the rows, and the temperature to the others.

    Without examples of both labels the score is their share of ones, or 0.5 without any.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    shift, scale = (pooled.mean(axis=0), pooled.std(axis=0) + 1e-6) if len(labels) else (np.zeros(2 * SIZE), np.ones(2 * SIZE))
    draw = np.random.default_rng(21)
    weights = [draw.normal(0, 0.15, (2 * SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(np.log(share / (1 - share)))]
    if len(np.unique(labels)) < 2:
        return Network(vectors, shift, scale, *weights[:3], float(weights[3]), 1.0)
    order = draw.permutation(len(labels))
    held, used = np.split(order, [len(order) // 5])
    weights[2] = draw.normal(0, 0.15, HIDDEN)
    x = (pooled - shift) / scale
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(rounds):
        for some in np.array_split(draw.permutation(used), len(used) // 64 + 1):
            hidden = np.tanh(x[some] @ weights[0] + weights[1])
            error = (_sure(hidden @ weights[2] + weights[3]) - labels[some]) / max(len(some), 1)
            back = error[:, None] * weights[2] * (1 - hidden**2)
            slopes = [x[some].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], error.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope**2
                speed = np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8
                weights[i] = weights[i] - 0.003 * means[i] / (1 - 0.9**step) / speed
    net = Network(vectors, shift, scale, *weights[:3], float(weights[3]), 1.0)
    logits, truth = _logits(net, pooled[held]), labels[held]
    tried = np.exp(np.linspace(-2, 3, 101))
    losses = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).sum() for t in tried]
    return net._replace(temperature=float(tried[np.argmin(losses)]))


def train(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = TRAINING_ROWS) -> Network:
    """Word vectors from all of ``docs``, and the network from labelled ones that meet ``learn``.

    ``labels`` has doc_id and quality (1 is good, 0 is bad, null says nothing).
    """
    labels = labels.where(F.col("quality").isin(0, 1)).where(learn).select("doc_id", "quality").distinct()
    thin = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(max(labels.count(), 1))) < rows
    chosen = docs.select("doc_id", "text").join(labels.where(thin), "doc_id")
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(list(pool(shared.value, texts)), pa.list_(pa.float64()))]

    found = annotate(chosen, compute, "pooled array<double>", ["doc_id", "quality"])
    found = found.select("row.quality", "row.doc_id", "pooled").toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    pooled = np.array(found["pooled"].to_pylist(), float).reshape(-1, 2 * SIZE)
    return fit(vectors, pooled, found["quality"].to_numpy().astype(float))


def score(docs: DataFrame, net: Network, keep: list[str] | None = None) -> DataFrame:
    """Per document ``row`` (the kept columns) and ``score``, the probability of good quality.

    Null and empty texts are scored as texts without words.  Every input row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def compute(texts: pa.Array) -> list[pa.Array]:
        net = shared.value
        return [pa.array(_sure(_logits(net, pool(net.vectors, texts)) / net.temperature))]

    return annotate(docs, compute, "score double", keep)


def held_out() -> Column:
    """Documents whose labels aren't learnt from: one in four, by checksum of the doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it reaches 0.7."""
    docs = read_table(spark, data_dir, "documents")
    net = train(docs, read_table(spark, data_dir, "labels"), ~held_out())
    found = score(docs, net, ["doc_id"]).select("row.doc_id", "score")
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
