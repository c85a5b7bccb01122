"""Finds benchmark passages in training documents and removes the documents.

Each task sorts the suffixes of its shard of documents into a suffix array over words
and searches every benchmark suffix in it by bisection.  That gives every place where a
window of 13 benchmark words stands verbatim.  Only suffixes that can match are sorted:
those that begin with enough word pairs that some benchmark item has too.

The benchmark goes to the tasks in blocks of bounded size, one pass over the documents
for each; a benchmark of up to ``BLOCK_BYTES`` takes one pass.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.batches import annotate, word_chunks
from loglens.sources.tables import read_table

WINDOW = 13
BLOCK_BYTES = 8 << 20
_SLOTS = 22


class Block(NamedTuple):
    """Search structures for one block of the benchmark."""

    words: np.ndarray  #: sorted hashes of the block's words; a word's id is its place + 1
    slots: np.ndarray  #: which leading hash bits occur among them
    pairs: np.ndarray  #: sorted pairs of ids that stand side by side in an item
    keys: np.ndarray  #: distinct windows, as big-endian ids
    lengths: np.ndarray  #: words in each distinct window
    owners: np.ndarray  #: (window, item) pairs, sorted by window
    names: list[str]


def _ids(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[place] == hashes, place + 1, 0)


def _keys(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """The first words from each start as a byte string that sorts like the suffix."""
    steps = np.arange(window)
    found = np.append(ids, np.zeros(window, ids.dtype))[starts[:, None] + steps]
    found = np.where(steps < lengths[:, None], found, 0).astype(">u4")
    return np.ascontiguousarray(found).view(f"S{4 * window}").ravel()


def build_block(names: list[str], texts: pa.Array, window: int = WINDOW) -> Block | None:
    """Index the benchmark items of one block; None if they hold no word."""
    hashes, items = [], []
    for chunk in word_chunks(texts):
        hashes.append(chunk.hashes)
        items.append(np.repeat(np.arange(len(chunk.bounds) - 1) + chunk.first_row, np.diff(chunk.bounds)))
    if not sum(map(len, hashes)):
        return None
    hashes, items = np.concatenate(hashes), np.concatenate(items)
    words = np.unique(hashes)
    ids = _ids(words, hashes)
    slots = np.zeros(1 << _SLOTS, bool)
    slots[words >> np.uint64(64 - _SLOTS)] = True
    beside = items[1:] == items[:-1]
    pairs = np.unique((ids[:-1] << 32 | ids[1:])[beside])
    ends = np.searchsorted(items, items, "right")
    size = np.minimum(ends - np.searchsorted(items, items), window)
    starts = np.flatnonzero(np.arange(len(ids)) + size <= ends)
    keys, first, which = np.unique(
        _keys(ids, starts, size[starts], window), return_index=True, return_inverse=True
    )
    owners = np.unique(np.stack([which, items[starts]], axis=1), axis=0)
    return Block(words, slots, pairs, keys, size[starts][first], owners, names)


def _search(block: Block, hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places where a window stands: (first word, length, distinct window)."""
    none = np.zeros(0, np.int64)
    ids = np.zeros(len(hashes), np.int64)
    likely = np.flatnonzero(block.slots[hashes >> np.uint64(64 - _SLOTS)])
    ids[likely] = _ids(block.words, hashes[likely])
    least = int(block.lengths.min())
    if len(ids) < least:
        return none, none, none
    row_end = np.repeat(bounds[1:], np.diff(bounds))
    if least > 1:
        linked = np.zeros(len(ids) + 1, np.int64)
        near = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        pair = ids[near] << 32 | ids[near + 1]
        place = np.minimum(np.searchsorted(block.pairs, pair), max(len(block.pairs) - 1, 0))
        linked[near[block.pairs[place] == pair] + 1] = 1
        linked = np.cumsum(linked)
        starts = np.flatnonzero(linked[least - 1 : len(ids)] - linked[: len(ids) - least + 1] == least - 1)
        starts = starts[starts + least <= row_end[starts]]
    else:
        starts = np.flatnonzero(ids)
    if not len(starts):
        return none, none, none
    suffixes = _keys(ids, starts, row_end[starts] - starts, window)
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    low = np.searchsorted(suffixes, block.keys, "left")
    high = np.searchsorted(suffixes, block.keys, "right")
    for k in np.flatnonzero(block.lengths < window):  # whatever follows a short item
        prefix = block.keys[k].ljust(4 * window, b"\0")[: 4 * int(block.lengths[k])]
        high[k] = np.searchsorted(suffixes, np.array([prefix.ljust(4 * window, b"\xff")], suffixes.dtype), "right")[0]
    found = high - low
    which = np.repeat(np.arange(len(found)), found)
    places = np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)
    return starts[order[places]], block.lengths[which], which


def _longest_run(covered: np.ndarray) -> int:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]])))
    return int((edges[1::2] - edges[::2]).max()) if len(edges) else 0


def match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep: list[str] | None = None
) -> DataFrame:
    """Per document: its words, how many stand in a benchmark window, and whose.

    ``docs`` needs ``text``; ``benchmark`` needs ``item_id`` and ``text``.  A window is
    ``window`` consecutive words of an item, or the whole item if it is shorter.  Returns
    ``row`` (a struct of the kept columns), ``n_words``, ``n_hit``, ``longest`` (the most
    consecutive hit words) and ``items`` (item ids as strings, in string order).

    Every input row gives one row, repeated rows too.  A null or empty text has no words
    and no hits; an item without words matches nothing; a null item id reads "null".  An
    empty benchmark hits nothing.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("name"), "text").where(
        "text is not null"
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-size // BLOCK_BYTES))
    context = docs.sparkSession.sparkContext
    kept = docs.columns if keep is None else keep
    state = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("kept"),
        F.struct("text", F.lit(b"").alias("hits"), F.array().cast("array<string>").alias("items")).alias("scan"),
    )
    for number in range(count):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(count)) == number).toArrow()
        block = context.broadcast(build_block(part["name"].to_pylist(), part["text"].combine_chunks(), window))
        last = number == count - 1
        state = _pass(state, block, window, last)
    return state.select(
        F.col("kept").alias("row"), "n_words", "n_hit", "longest", F.array_sort(F.array_distinct("items")).alias("items")
    )


def _pass(state: DataFrame, block, window: int, last: bool) -> DataFrame:
    """Add the hits of one benchmark block to what earlier blocks hit."""

    def compute(scan: pa.Array) -> list[pa.Array]:
        texts, before, named = scan.flatten()
        index = block.value
        n_words, n_hit, longest, hits, items = [], [], [], [], []
        for chunk in word_chunks(texts):
            bounds, total = chunk.bounds, len(chunk.hashes)
            covered = np.zeros(total, bool)
            owners: dict[int, set[str]] = {}
            if index is not None and total:
                places, lengths, which = _search(index, chunk.hashes, bounds, window)
                edges = np.bincount(places, minlength=total + 1) - np.bincount(places + lengths, minlength=total + 1)
                covered = np.cumsum(edges[:total]) > 0
                rows = np.searchsorted(bounds, places, "right") - 1
                for row, k in np.unique(np.stack([rows, which], axis=1), axis=0).tolist():
                    a, b = np.searchsorted(index.owners[:, 0], [k, k + 1])
                    owners.setdefault(row, set()).update(index.names[i] for i in index.owners[a:b, 1])
            for row in range(len(bounds) - 1):
                own = covered[bounds[row] : bounds[row + 1]]
                at = chunk.first_row + row
                if old := before[at].as_py():
                    own = own | np.unpackbits(np.frombuffer(old, np.uint8), count=len(own)).astype(bool)
                some = own.any()
                n_words.append(len(own))
                n_hit.append(int(own.sum()) if some else 0)
                longest.append(_longest_run(own) if some else 0)
                hits.append(np.packbits(own).tobytes() if some and not last else b"")
                items.append([*(named[at].as_py() or ()), *owners.get(row, ())])
        found = pa.array(items, pa.list_(pa.string()))
        tail = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(longest, pa.int64())]
        if last:
            return [*tail, found]
        return [*tail, pa.StructArray.from_arrays([texts, pa.array(hits, pa.binary()), found], ["text", "hits", "items"])]

    numbers = "n_words long, n_hit long, longest long, "
    after = "items array<string>" if last else "next struct<text: string, hits: binary, items: array<string>>"
    out = annotate(state, compute, numbers + after, ["kept"], text="scan")
    if last:
        return out.select("row.kept", "n_words", "n_hit", "longest", "items")
    return out.select("row.kept", F.col("next").alias("scan"))


def is_contaminated(share: int = 20) -> Column:
    """At least one word in ``share`` is hit (5 % by default)."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    return match_benchmark(docs, benchmark).where(~is_contaminated()).select("row.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document repeats passages of the benchmark table."""
    found = match_benchmark(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "longest",
    )
