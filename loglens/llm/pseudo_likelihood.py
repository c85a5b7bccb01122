"""Scores documents by masked pseudo-likelihood.

Every word is predicted from the words on both sides of it, as if it were masked, and the
log probabilities are summed.  The network sees two words on each side.  Words have codes of
three digits: it predicts the first digit, and then each further one given those before it.
Frequent words have codes of their own.  All others share a code by their ending, which says much
about how a word is used, and the word's share of its code does the rest.

Counts and training cover the whole corpus.  Tasks train on their own texts from a common
start, and the mean of their networks, weighted by words, is the result.  The vocabulary has
no bound: every task has the counts of the most frequent words, and the counts of all others
are joined to the documents that hold such words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.batches import BATCH_BYTES, Words, annotate, mix, word_chunks
from loglens.session import checkpoint_dir
from loglens.sources.tables import read_table

DIGITS, LENGTH = 16, 3
"""Values of a digit, and digits of a code."""
ENDINGS = 2 * DIGITS**2
"""Codes for words by their ending; the first digit of these is 0 or 1."""
ALONE = DIGITS**LENGTH - ENDINGS
"""Most frequent words, which have codes of their own."""
COMMON = 50_000
"""Words whose counts every task has.  The others' counts are joined."""
STEPS = (-2, -1, 1, 2)
"""Places of the words that the network sees, from the masked one."""
SEEN, SEEN_ENDINGS = 512, 64
"""Kinds of words on the input side: 0 is the edge of a text, the last 64 are endings."""
HIDDEN = 24
BATCH = 1024
RATE = 0.02
_FLUSH = 1 << 20
_SHAPES = [(len(STEPS), SEEN, HIDDEN)] + [s for i in range(LENGTH) for s in ((DIGITS**i, HIDDEN), (HIDDEN, DIGITS))]


class Known(NamedTuple):
    """What every task needs; its size doesn't follow the corpus."""

    words: np.ndarray  #: sorted hashes of the common words
    ranks: np.ndarray  #: place of each by frequency, from 0
    logs: np.ndarray  #: log count of each
    endings: np.ndarray  #: log count of all words that share the code of an ending
    shares: list[np.ndarray]  #: for each digit its log shares, by the digits before it
    weights: list[np.ndarray]  #: of the network, in the order of ``_SHAPES``


class Model(NamedTuple):
    known: Known
    counts: DataFrame  #: (key, log_n) of all words that occur more than once


def _endings(chunk: Words) -> np.ndarray:
    """The ending of each word: a hash of its last three bytes."""
    total = np.ones(len(chunk.ends), np.uint64)
    for back in (1, 2, 3):
        at = chunk.ends - back
        total = total * np.uint64(257) + np.where(at >= chunk.starts, chunk.data[np.maximum(at, 0)] | 32, 0).astype(np.uint64)
    return (mix(total) % np.uint64(ENDINGS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their endings and counts, summed up for about a million words at a time."""

    def counts() -> pa.RecordBatch:
        keys, first, n = np.unique(np.concatenate(words), return_index=True, return_counts=True)
        columns = [pa.array(keys.view(np.int64)), pa.array(np.concatenate(endings)[first].astype(np.int32)), pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, names=["key", "ending", "n"])

    words: list[np.ndarray] = []
    endings: list[np.ndarray] = []
    for batch in batches:
        for chunk in word_chunks(batch["text"]):
            words.append(chunk.hashes)
            endings.append(_endings(chunk))
            if sum(map(len, words)) > _FLUSH:
                yield counts()
                words, endings = [], []
    if words:
        yield counts()


def _codes(ranks: np.ndarray) -> np.ndarray:
    """Codes of frequent words: the most frequent ones differ in the first digits."""
    tops = DIGITS - ENDINGS // DIGITS**2
    rest = ranks // tops
    return ((DIGITS - tops + ranks % tops) * DIGITS + rest % DIGITS) * DIGITS + rest // DIGITS


def _look_up(known: Known, chunk: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code, kind on the input side, log share in the code, and whether the count is known.

    Where it isn't, the share is that of a word that occurs once.
    """
    endings = _endings(chunk)
    if not len(known.words):
        return endings, SEEN - SEEN_ENDINGS + endings % SEEN_ENDINGS, -known.endings[endings], np.zeros(len(endings), bool)
    place = np.minimum(np.searchsorted(known.words, chunk.hashes), len(known.words) - 1)
    found = known.words[place] == chunk.hashes
    ranks = np.where(found, known.ranks[place], COMMON)
    alone = ranks < ALONE
    shares = np.where(alone, 0, np.where(found, known.logs[place], 0) - known.endings[endings])
    kinds = np.where(ranks < SEEN - SEEN_ENDINGS - 1, ranks + 1, SEEN - SEEN_ENDINGS + endings % SEEN_ENDINGS)
    return np.where(alone, _codes(ranks), endings), kinds, shares, found


def _around(kinds: np.ndarray, bounds: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    """Kinds of the words around some places; 0 beyond the edges of their text."""
    row = np.searchsorted(bounds, places, "right") - 1
    low, high = bounds[row], bounds[row + 1]
    near = [places + step for step in STEPS]
    return [np.where((at >= low) & (at < high), kinds[np.clip(at, 0, len(kinds) - 1)], 0) for at in near]


def predict(known: Known, near: list[np.ndarray], codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each digit: the digits before it as one number, the digit, log shares of all digits
    (a column for each word), and the hidden layer."""
    total = sum(known.weights[0][i][kinds] for i, kinds in enumerate(near))
    for i in range(LENGTH):
        after, out = known.weights[2 * i + 1 : 2 * i + 3]
        before, digit = np.divmod(codes // DIGITS ** (LENGTH - 1 - i), DIGITS)
        hidden = np.tanh(total + after[before])
        scores = out.T @ hidden.T + known.shares[i].T[:, before]
        scores -= scores.max(axis=0)
        yield before, digit, scores - np.log(np.exp(scores).sum(axis=0)), hidden


def _sums(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of ``values`` for each place."""
    width = values.shape[1]
    cells = (places[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, values.ravel(), size * width).astype(np.float32).reshape(size, width)


def slopes(known: Known, near: list[np.ndarray], codes: np.ndarray) -> list[np.ndarray]:
    """How the mean negative log probability of the codes changes with each weight."""
    found, total, rows = [], 0, np.arange(len(codes))
    for i, (before, digit, logs, hidden) in enumerate(predict(known, near, codes)):
        error = np.exp(logs)
        error[digit, rows] -= 1
        error *= np.float32(1 / len(codes))
        inner = (error.T @ known.weights[2 * i + 2].T) * (1 - hidden**2)
        found += [_sums(before, inner, DIGITS**i), (error @ hidden).T]
        total = total + inner
    return [np.stack([_sums(kinds, total, SEEN) for kinds in near]), *found]


def _trained(texts: DataFrame, known: Known, batch: int) -> Known:
    """One pass over all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, draw, words, step = shared.value, np.random.default_rng(1), 0, 0
        own = start._replace(weights=[w.copy() for w in start.weights])
        means, squares = ([np.zeros_like(w) for w in own.weights] for _ in range(2))
        for texts in batches:
            for chunk in word_chunks(texts["text"]):
                codes, kinds, _, _ = _look_up(own, chunk)
                order = draw.permutation(len(codes))
                words += len(codes)
                for at in range(0, len(order), batch):
                    places, step = order[at : at + batch], step + 1
                    for i, slope in enumerate(slopes(own, _around(kinds, chunk.bounds, places), codes[places])):
                        means[i] += 0.1 * (slope - means[i])
                        squares[i] += 0.01 * (slope**2 - squares[i])
                        size = np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-6
                        own.weights[i] -= RATE / (1 - 0.9**step) * means[i] / size
        if words:
            values = np.concatenate([w.ravel() for w in own.weights])
            columns = [pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values), pa.array(np.full(len(values), words))]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "value", "words"])

    found = texts.mapInArrow(run, "place int, value float, words long")
    mean = found.groupBy("place").agg((F.sum(F.col("value") * F.col("words")) / F.sum("words")).alias("value")).toArrow()
    if not mean.num_rows:
        return known
    values = np.zeros(mean.num_rows, np.float32)
    values[mean["place"].to_numpy()] = mean["value"].to_numpy()
    ends = np.cumsum([w.size for w in known.weights])[:-1]
    return known._replace(weights=[v.reshape(s) for v, s in zip(np.split(values, ends), _SHAPES, strict=True)])


def train(docs: DataFrame, passes: int = 1, batch: int = BATCH) -> Model:
    """Count and learn over all texts; null and empty ones add nothing.

    One pass is enough for a large corpus.  Small ones need more of them, or smaller batches.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    texts = docs.select("text")
    found = texts.mapInArrow(_count, "key long, ending int, n long")
    words = found.groupBy("key").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")).checkpoint()
    top = words.orderBy(F.desc("n"), "key").limit(COMMON).toArrow()
    keys, endings, n = top["key"].to_numpy().view(np.uint64), top["ending"].to_numpy(), top["n"].to_numpy().astype(float)
    shared = np.zeros(ENDINGS)
    for row in words.groupBy("ending").agg(F.sum("n").alias("n")).collect():  # one row for each ending
        shared[row.ending] = row.n
    np.subtract.at(shared, endings[:ALONE], n[:ALONE])

    codes = np.zeros(DIGITS**LENGTH)
    codes[:ENDINGS] = shared
    codes[_codes(np.arange(len(n[:ALONE])))] = n[:ALONE]
    digits = [(codes + 0.001).reshape(DIGITS**i, DIGITS, -1).sum(axis=2) for i in range(LENGTH)]
    draw, order = np.random.default_rng(1), np.argsort(keys)
    known = Known(
        keys[order],
        order,
        np.log(n[order]),
        np.log(np.maximum(shared, 1)),
        [np.log(d / d.sum(axis=1, keepdims=True)).astype(np.float32) for d in digits],
        [draw.normal(0, 0.1, shape).astype(np.float32) for shape in _SHAPES],
    )
    for _ in range(passes):
        known = _trained(texts, known, batch)
    return Model(known, words.where("n > 1").select("key", F.log("n").alias("log_n")))


def score(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Per document ``row`` (the kept columns), ``n_words`` and ``log_likelihood``.

    The natural logarithm of the chance of each word given its neighbours, summed over the
    whole text.  A word that the corpus lacks counts like one that it has once.  Null, empty
    and wordless texts have 0 words and 0.  Every row gives one row.
    """
    checkpoint_dir(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model.known)

    def compute(texts: pa.Array) -> list[pa.Array]:
        known, n_words, sums = shared.value, [np.zeros(0, np.int64)], [np.zeros(0)]
        rare, n_rare = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for chunk in word_chunks(texts):
            codes, kinds, logs, found = _look_up(known, chunk)
            for at in range(0, len(codes), BATCH):
                places = np.arange(at, min(at + BATCH, len(codes)))
                for _, digit, shares, _ in predict(known, _around(kinds, chunk.bounds, places), codes[places]):
                    logs[places] += shares[digit, places - at]
            n_words.append(np.diff(chunk.bounds))
            sums.append(np.diff(np.concatenate([[0], np.cumsum(logs)])[chunk.bounds]))
            rare.append(chunk.hashes[~found])
            n_rare.append(np.diff(np.concatenate([[0], np.cumsum(~found)])[chunk.bounds]))
        ends = pa.array(np.cumsum(np.concatenate(n_rare)).astype(np.int32))
        words = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rare).view(np.int64)))
        return [pa.array(np.concatenate(n_words)), pa.array(np.concatenate(sums)), words]

    found = annotate(docs, compute, "n_words long, log_known double, rare array<long>", keep)
    found = found.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    rare = found.select("id", F.explode("rare").alias("key")).join(model.counts, "key")
    more = rare.groupBy("id").agg(F.sum("log_n").alias("log_rare"))
    total = F.col("log_known") + F.coalesce("log_rare", F.lit(0.0))
    return found.drop("rare").join(more, "id", "left").select("row", "n_words", total.alias("log_likelihood"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document, in total and per word."""
    docs = read_table(spark, data_dir, "documents")
    return score(docs, train(docs), ["doc_id"]).select(
        "row.doc_id", "n_words", "log_likelihood", F.try_divide("log_likelihood", "n_words").alias("per_word")
    )
