"""Language identification by words first, then by ever shorter character n-grams.

A known word scores by its log frequency in each language.  A word that the model
doesn't know is read letter by letter: at each place the longest known n-gram counts,
from four letters down to one.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.llm.batches import WORD_BYTES, annotate, text_bytes, word_chunks
from loglens.session import checkpoint_dir
from loglens.sources.tables import read_table

TRAINING_ROWS = 4_000
"""Labelled documents that each language is learnt from, about: more are thinned by hash."""
MODEL_GRAMS = 15_000
"""Words, and n-grams of each length, that the model keeps per language."""
LONGEST = 4
UNKNOWN = "und"
_REMEMBERED = 300_000

_LETTERS = WORD_BYTES.copy()
_LETTERS[48:58] = False
_ASCII_LETTERS = _LETTERS & (np.arange(256) < 128)


class Model(NamedTuple):
    languages: list[str]
    words: np.ndarray  #: sorted hashes of the known words
    scores: np.ndarray  #: (word, language)
    grams: dict[str, np.ndarray]
    weight: float  #: what an unseen word counts beside a known one


def grams(word: str) -> Iterator[str]:
    """All n-grams of a word with its edges marked."""
    marked = f" {word} "
    for n in range(1, LONGEST + 1):
        yield from (marked[i : i + n] for i in range(len(marked) - n + 1))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (length 0) and n-grams of a batch's texts, counted per language."""
    for batch in batches:
        words: dict[str, Counter] = defaultdict(Counter)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            words[language].update("".join(c if c.isalpha() else " " for c in text.lower()).split())
        for language, found in words.items():
            parts: Counter = Counter()
            for word, n in found.items():
                for gram in grams(word):
                    parts[gram] += n
            lengths = [0] * len(found) + list(map(len, parts))
            columns = [[language] * len(lengths), lengths, [*found, *parts], [*found.values(), *parts.values()]]
            kinds = (pa.string(), pa.int32(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["lang", "length", "gram", "n"]
            )


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    Each language is learnt from about ``rows`` documents, chosen by a hash of the text.
    """
    labelled = labelled.select("lang", "text").where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    chosen = labelled.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text", F.lit(7)), F.col("docs")) < rows
    )
    counts = chosen.select("lang", "text").mapInArrow(_count, "lang string, length int, gram string, n long")
    counts = counts.groupBy("lang", "length", "gram").agg(F.sum("n").alias("n"))
    checkpoint_dir(labelled.sparkSession)
    counts = counts.checkpoint()
    totals = {(r.lang, r.length): r.n for r in counts.groupBy("lang", "length").agg(F.sum("n").alias("n")).collect()}
    order = Window.partitionBy("lang", "length").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= MODEL_GRAMS)
    table = top.select("lang", "length", "gram", "n").toArrow()
    return _model(sorted({k[0] for k in totals}), totals, table)


def _model(languages: list[str], totals: dict[tuple[str, int], int], table: pa.Table) -> Model:
    place = {name: i for i, name in enumerate(languages)}
    found: dict[tuple[int, str], np.ndarray] = {}
    for language, length, gram, n in zip(*(table[c].to_pylist() for c in table.column_names), strict=True):
        found.setdefault((min(length, 1), gram), np.zeros(len(languages)))[place[language]] = n / totals[language, length]
    scored = {}
    for key, share in found.items():
        log = np.log(share + 1e-6)
        scored[key] = (log - log.mean()).astype(np.float32)
    words = [gram for kind, gram in scored if not kind]
    hashes = np.concatenate([np.zeros(0, np.uint64), *(_word_hashes(words[i : i + 5000]) for i in range(0, len(words), 5000))])
    order = np.argsort(hashes)
    scores = np.array([scored[0, w] for w in words], np.float32).reshape(len(words), len(languages))
    return Model(languages, hashes[order], scores[order], {g: v for (kind, g), v in scored.items() if kind}, 0.5)


def _word_hashes(words: list[str]) -> np.ndarray:
    """One hash per word; combining marks that aren't letters never get here."""
    return np.concatenate([chunk.hashes for chunk in word_chunks(pa.array(words, pa.string()), _LETTERS)])


def _spell(model: Model, word: str) -> np.ndarray:
    """Score of an unseen word: the mean over its letters of the longest known n-gram."""
    marked, total, places = f" {word} ", np.zeros(len(model.languages), np.float32), 0
    for i in range(len(marked) - 1):
        for n in range(LONGEST, 0, -1):
            score = model.grams.get(marked[i : i + n])
            if score is not None:
                total += score
                places += 1
                break
    return total * (model.weight / max(places, 1))


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    found = np.zeros(len(texts), bool)
    for i in range(len(texts)):
        part = data[offsets[i] : offsets[i + 1]]
        found[i] = _ASCII_LETTERS[part[:64]].any() or _ASCII_LETTERS[part].any()
        if not found[i] and len(part):
            found[i] = any(unicodedata.category(c)[0] == "L" for c in part.tobytes().decode())
    return found


def with_letters(docs: DataFrame) -> DataFrame:
    """The documents whose text has a letter."""
    return annotate(docs, lambda texts: [pa.array(_has_letter(texts))], "written boolean").where("written").select("row.*")


def identify(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Per document ``row`` (the kept columns), ``lang_pred`` and ``score`` (0 to 1).

    The score is the language's share of the evidence.  A text that is null or has no
    letter gets "und" and 0; so does every text if nothing was learnt.  Equal scores go to
    the language first in alphabetical order.  Every input row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    remembered: dict[int, np.ndarray] = {}

    def compute(texts: pa.Array) -> list[pa.Array]:
        known = shared.value
        names, scores = [], []
        letters = _has_letter(texts)
        for chunk in word_chunks(texts, _LETTERS) if known.languages else ():
            points = _points(known, chunk, remembered)
            sums = np.concatenate([np.zeros((1, len(known.languages))), np.cumsum(points, axis=0, dtype=np.float64)])
            total = sums[chunk.bounds[1:]] - sums[chunk.bounds[:-1]]
            best = total.argmax(axis=1)
            odds = np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -700))
            share = 1 / odds.sum(axis=1)
            has = letters[chunk.first_row : chunk.first_row + len(best)]
            names += [known.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), has.tolist(), strict=True)]
            scores += np.where(has, share, 0).tolist()
        if not known.languages:
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return annotate(docs, compute, "lang_pred string, score double", keep)


def _points(model: Model, chunk, remembered: dict[int, np.ndarray]) -> np.ndarray:
    """The score of each word of a chunk in each language."""
    if not len(model.words):
        return np.zeros((len(chunk.hashes), len(model.languages)), np.float32)
    place = np.minimum(np.searchsorted(model.words, chunk.hashes), len(model.words) - 1)
    points = model.scores[place]
    unseen = np.flatnonzero(model.words[place] != chunk.hashes)
    hashes, first, which = np.unique(chunk.hashes[unseen], return_index=True, return_inverse=True)
    if len(remembered) > _REMEMBERED:
        remembered.clear()
    spelt = np.zeros((len(hashes), len(model.languages)), np.float32)
    for i, (key, at) in enumerate(zip(hashes.tolist(), unseen[first].tolist(), strict=True)):
        score = remembered.get(key)
        if score is None:
            word = chunk.data[chunk.starts[at] : chunk.ends[at]].tobytes().decode().lower()
            score = remembered[key] = _spell(model, word)
        spelt[i] = score
    points[unseen] = spelt[which]
    return points


def held_out():
    """Documents that no model here learns from: one in five, by checksum of the doc_id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the documents not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, train(docs.where(~held_out())), keep=["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
