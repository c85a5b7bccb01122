"""Finds and removes passages that repeat across documents, with a sparse suffix array.

Suffixes are kept only at minimiser positions: places that the text itself selects, so a
repeated passage selects the same ones wherever it stands.  The suffixes of all documents
are sorted in one distributed sort, each is compared with the ones just before it, and a
match is extended to the left and right.  The sort key begins with a hash of the words
that a shared passage must have in common and ends with the document, so a passage in a
third of all documents still spreads over many tasks, and the copy in the smallest doc_id
is the one that stays.

The few suffixes just before one may share less with it than an earlier one does, as where
many documents have a notice in common and some of them more than that.  Runs of 50 words
that a suffix stands for and that no match covers are therefore sorted by a hash of all
their words.  Equal runs then lie side by side, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.batches import Words, annotate, mix, word_chunks
from loglens.session import checkpoint_dir
from loglens.sources.tables import read_table

MIN_WORDS = 50
SPREAD = 16
"""In any so many consecutive places of a text, at least one suffix is kept; a power of two."""
SHARED = MIN_WORDS - SPREAD + 1
"""Words from a kept suffix on that any repeated passage around it has in common."""
EDGE = SPREAD - 1
NEIGHBOURS = 4
"""Suffixes before it, in sorted order, that a suffix is compared with."""

_U64 = np.uint64
_PLACE = _U64((1 << 28) - 1)
_KEYS = ["shared", "doc_id", "version", "place"]
_SUFFIXES = "shared long, doc_id long, version long, place int, edges binary"
_MATCHES = "doc_id long, version long, first int, last int, copy_of long"


def combined(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words."""
    total, done, level, width = np.zeros(len(hashes) - size + 1, _U64), 0, hashes, 1
    while width <= size:
        if size & width:
            total = total * _U64(0xC2B2AE3D27D4EB4F) + level[done : done + len(total)]
            done += width
        level = mix(level[:-width] * _U64(0x9E3779B97F4A7C15) + level[width:]) if len(level) > width else level[:0]
        width *= 2
    return mix(total)


def _chosen(hashes: np.ndarray) -> np.ndarray:
    """The minimiser of each run of ``SPREAD`` places: the one with the least hash."""
    order = mix(hashes[:-1] * _U64(3) + hashes[1:]) & ~_PLACE | np.arange(len(hashes) - 1, dtype=_U64)
    width = 1
    while width < SPREAD:
        order = np.minimum(order[:-width], order[width:])
        width *= 2
    return (order & _PLACE).astype(np.int64)


def suffixes(chunk: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Kept suffixes of a chunk: row, place in the row, hash of the shared words, and edges.

    Edges are two bytes for each word just outside the shared ones, to the left and then to
    the right, and two for the runs of ``MIN_WORDS`` words that chose the suffix: the least
    and the greatest number of words that such a run has before it.
    """
    hashes, bounds = chunk.hashes, chunk.bounds
    starts = np.arange(max(len(hashes) - MIN_WORDS + 1, 0))
    starts = starts[starts + MIN_WORDS <= np.repeat(bounds[1:], np.diff(bounds))[: len(starts)]]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, _U64), np.zeros((0, 2 * EDGE + 1), np.uint16))
    chosen = _chosen(hashes)[starts]
    new = np.flatnonzero(np.diff(chosen, prepend=-1))
    places = chosen[new]
    most = places - starts[new]
    least = most - np.diff(np.append(new, len(chosen))) + 1
    row = np.searchsorted(bounds, places, "right") - 1
    short = np.pad((hashes >> _U64(48)).astype(np.uint16) | np.uint16(1), EDGE)
    steps = np.concatenate([np.arange(-1, -EDGE - 1, -1), np.arange(SHARED, SHARED + EDGE)])
    near = places[:, None] + steps
    edges = np.where((near >= bounds[row][:, None]) & (near < bounds[row + 1][:, None]), short[near + EDGE], 0)
    edges = np.column_stack([edges, least * SPREAD + most]).astype(np.uint16)
    return row, places - bounds[row], combined(hashes, SHARED)[places], edges


def _fixed_binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in word_chunks(batch["text"]):
            row, place, shared, edges = suffixes(chunk)
            at = pa.array(row + chunk.first_row)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shared.view(np.int64)),
                    batch["doc_id"].take(at),
                    batch["version"].take(at),
                    pa.array(place.astype(np.int32)),
                    _fixed_binary(edges),
                ],
                names=["shared", "doc_id", "version", "place", "edges"],
            )


def _lengths(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words two suffixes share to the left, and to the right of the shared ones."""
    same = (a == b) & (a > 0)
    left, right = (np.logical_and.accumulate(s, axis=1).sum(axis=1) for s in (same[:, :EDGE], same[:, EDGE:]))
    return left, right


_FACTORS = mix(np.arange(1, 2 * EDGE + 1, dtype=_U64)) | _U64(1)


def _runs(shared: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``MIN_WORDS`` words with 0, 1, ... ``EDGE`` words before the suffix."""
    parts = edges * _FACTORS
    left, right = (np.pad(np.cumsum(p, axis=1), ((0, 0), (1, 0))) for p in (parts[:, :EDGE], parts[:, EDGE:]))
    return mix(shared.view(_U64)[:, None] + left + right[:, ::-1])


def _compare(table: pa.Table, fresh: int) -> Iterator[pa.RecordBatch]:
    """Match each suffix from row ``fresh`` on with the best of its neighbours before it.

    Then come the runs that no match covers, of suffixes that share words with another one.
    """
    keys = table["shared"].to_numpy()
    count = len(keys)
    edges = np.frombuffer(b"".join(table["edges"].to_pylist()), np.uint16).reshape(count, 2 * EDGE + 1)
    edges, (least, most) = edges[:, :-1], np.divmod(edges[:, -1:], SPREAD)
    best, left, right, source = (np.zeros(count, np.int64) for _ in range(4))
    for step in range(1, min(NEIGHBOURS, count - 1) + 1):
        at = np.flatnonzero(keys[step:] == keys[:-step]) + step
        at = at[(at >= fresh) & (best[at] < SHARED + 2 * EDGE)]
        before, after = _lengths(edges[at], edges[at - step])
        better = before + after + SHARED > best[at]
        at, before, after = at[better], before[better], after[better]
        best[at], left[at], right[at], source[at] = before + after + SHARED, before, after, at - step
    found = np.flatnonzero(best >= MIN_WORDS)
    place = table["place"].to_numpy()
    yield _found(table, found, place[found] - left[found], place[found] + SHARED + right[found], source[found])

    before = np.arange(SPREAD)
    missing = (before >= least) & (before <= most) & ((before > left[:, None]) | (EDGE - before > right[:, None]))
    some = missing.any(axis=1)
    again = np.append(False, keys[1:] == keys[:-1])
    group = np.cumsum(~again) - 1
    wanted = np.zeros(group[-1] + 1, bool)
    wanted[group[again & some]] = True
    # Suffixes with the same words may also stand before or after the rows at hand.
    wanted[group[[max(fresh - 1, 0), -1]]] = True
    rows = np.flatnonzero(wanted[group] & some)
    rows = rows[rows >= fresh]
    hashes = pa.array(_runs(keys[rows], edges[rows]).view(np.int64).ravel(), mask=~missing[rows].ravel())
    runs = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * SPREAD), hashes)
    yield _found(table, rows, place[rows], place[rows], rows, runs)


def _found(
    table: pa.Table, rows: np.ndarray, first: np.ndarray, last: np.ndarray, source: np.ndarray, more: pa.Array | None = None
) -> pa.RecordBatch:
    """Places in the documents of some rows, each with the document of its source."""
    columns = [
        table["doc_id"].take(pa.array(rows)),
        table["version"].take(pa.array(rows)),
        pa.array(first.astype(np.int32)),
        pa.array(last.astype(np.int32)),
        table["doc_id"].take(pa.array(source)),
        pa.nulls(len(rows), pa.list_(pa.int64())) if more is None else more,
    ]
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "version", "first", "last", "copy_of", "runs"])


def _distinct(table: pa.Table, fresh: int) -> pa.Table:
    """The table without rows from ``fresh`` on that equal the one before: a repeated document's."""
    same = np.ones(max(table.num_rows - 1, 0), bool)
    for name in _KEYS:
        values, null = pc.fill_null(table[name], 0).to_numpy(), pc.is_null(table[name]).to_numpy()
        same &= (values[1:] == values[:-1]) & (null[1:] == null[:-1])
    same[: max(fresh - 1, 0)] = False
    return table.filter(pa.array(np.append(True, ~same))) if same.any() else table


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sorted suffixes of a partition."""
    tail: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = pa.Table.from_batches([batch])
        fresh = 0 if tail is None else tail.num_rows
        table = _distinct(new if tail is None else pa.concat_tables([tail, new]), fresh)
        yield from _compare(table, fresh)
        tail = table.slice(max(0, table.num_rows - NEIGHBOURS)).combine_chunks()


def _equal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted runs those that equal the one before; the first and last of a partition also
    come back with their hash, for the comparison across partitions."""

    def places(table: pa.Table, rows: np.ndarray, source: np.ndarray, run: pa.Array) -> pa.RecordBatch:
        first = table["place"].to_numpy()[rows]
        found = _found(table, rows, first, first + MIN_WORDS, source, run)
        return pa.RecordBatch.from_arrays(found.columns, names=[*found.schema.names[:-1], "run"])

    last: pa.Table | None = None
    end = np.zeros(1, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if last is None:
            yield places(table, end, end, table["run"].slice(0, 1))
        else:
            table = pa.concat_tables([last, table])
        runs = table["run"].to_numpy()
        rows = np.flatnonzero(runs[1:] == runs[:-1]) + 1
        yield places(table, rows, rows - 1, pa.nulls(len(rows), pa.int64()))
        last = table.slice(table.num_rows - 1).combine_chunks()
    if last is not None:
        yield places(last, end, end, last["run"])


def _equal_places(runs: DataFrame) -> DataFrame:
    """Places of the runs that an earlier document, or an earlier place, has too."""
    keys = ["run", "doc_id", "version", "place"]
    ordered = runs.select(*keys).repartitionByRange(*keys).sortWithinPartitions(*keys)
    found = ordered.mapInArrow(_equal_runs, _MATCHES + ", run long").checkpoint()
    # Two rows for each partition: where one ends, the next may go on with the same run.
    ends = {tuple(r) for r in found.where("run is not null").select("run", "doc_id", "version", "first", "last").collect()}
    ordered_ends = sorted(ends, key=lambda r: (r[0], r[1] is not None, r[1] or 0, *r[2:]))
    across = [(*b[1:], a[1]) for a, b in pairwise(ordered_ends) if a[0] == b[0]]
    return found.where("run is null").drop("run").union(runs.sparkSession.createDataFrame(across, _MATCHES))


def repeated_places(docs: DataFrame) -> DataFrame:
    """(doc_id, version, spans) of documents that repeat a passage of an earlier document.

    ``spans`` lists overlapping places (first word, word after the last, doc_id of the
    earlier copy).  ``version`` is a hash of the text, which tells rows with one doc_id apart.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    ordered = texts.mapInArrow(_scan, _SUFFIXES).repartitionByRange(*_KEYS).sortWithinPartitions(*_KEYS)
    found = ordered.mapInArrow(_neighbours, _MATCHES + ", runs array<long>").checkpoint()
    runs = found.where("runs is not null").select("doc_id", "version", "first", F.posexplode("runs").alias("before", "run"))
    runs = runs.where("run is not null").withColumn("place", F.col("first") - F.col("before"))
    matches = found.where("runs is null").drop("runs").union(_equal_places(runs))
    return matches.groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", "last", "copy_of")).alias("spans"))


def _merged(spans: list[dict]) -> list[dict]:
    """Overlapping or touching spans as one."""
    out: list[dict] = []
    for span in sorted(spans or (), key=lambda s: (s["first"], s["last"])):
        if out and span["first"] <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], span["last"])
        else:
            out.append(dict(span))
    return out


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per repeated passage: (doc_id, first_word, n_words, copy_of).

    A passage of at least 50 words that also stands in a document before it, by doc_id, or
    earlier in the same one.  ``copy_of`` names a document that holds the start of it.
    Words are runs of letters and digits and differ by more than the case of A-Z.  Null,
    empty and short texts have none; rows that repeat as a whole count as one document; a
    null doc_id comes first.
    """

    def compute(spans: pa.Array) -> list[pa.Array]:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("copy_of", pa.int64())]))
        return [pa.array([_merged(s) for s in spans.to_pylist()], kind)]

    fields = "passages array<struct<first: int, last: int, copy_of: long>>"
    found = annotate(repeated_places(docs), compute, fields, ["doc_id"], text="spans")
    return found.select("row.doc_id", F.explode("passages").alias("p")).select(
        "doc_id", F.col("p.first").alias("first_word"), (F.col("p.last") - F.col("p.first")).alias("n_words"), "p.copy_of"
    )


def _without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One of the rows that share doc_id and text, where the text is long enough for a passage."""
    keys = [F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_version")]
    often = docs.where("text is not null").groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").checkpoint()
    if often.isEmpty():
        return docs
    same = docs["doc_id"].cast("long").eqNullSafe(often["_id"]) & (F.xxhash64(docs["text"]) == often["_version"])
    repeated = docs.join(often, same, "left_semi")
    long = F.regexp_count("text", F.lit(r"[0-9A-Za-z[^\x00-\x7F]]+")) >= MIN_WORDS
    once = repeated.where(long).dropDuplicates(["doc_id", "text"])
    return docs.join(often, same, "left_anti").union(repeated.where(~long)).union(once)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without passages that repeat earlier ones, with all their columns.

    Of each passage the copy in the smallest doc_id stays, and of rows that repeat as a
    whole any one.  A document of which no word is left goes; any other keeps the rest of
    its text as it stands.
    """
    places = repeated_places(docs).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "spans")
    docs = _without_repeated_rows(docs)
    same = docs["doc_id"].cast("long").eqNullSafe(places["_id"]) & (F.xxhash64(docs["text"]) == places["_version"])
    scan = F.struct(docs["text"], places["spans"]).alias("scan")
    joined = docs.join(places, same, "left").select(F.struct(*[docs[c] for c in docs.columns]).alias("kept"), scan)

    def compute(scans: pa.Array) -> list[pa.Array]:
        texts, spans = scans.flatten()
        if spans.null_count == len(spans):
            return [texts]
        out = texts.to_pylist()
        for chunk in word_chunks(texts):
            for row in range(len(chunk.bounds) - 1):
                if found := spans[chunk.first_row + row].as_py():
                    out[chunk.first_row + row] = _cut(chunk, row, _merged(found))
        return [pa.array(out, pa.string())]

    out = annotate(joined, compute, "cut string", ["kept"], text="scan")
    out = out.where("cut is not null or row.kept.text is null")
    return out.select(*[F.col("cut").alias(c) if c == "text" else F.col(f"row.kept.`{c}`") for c in docs.columns])


def _cut(chunk: Words, row: int, spans: list[dict]) -> str | None:
    """A text without some runs of words; None if no word is left."""
    first, after = chunk.bounds[row], chunk.bounds[row + 1]
    if sum(s["last"] - s["first"] for s in spans) >= after - first:
        return None
    parts, at = [], chunk.offsets[row]
    for span in spans:
        parts.append(chunk.data[at : chunk.starts[first + span["first"]]])
        end = first + span["last"]
        at = chunk.starts[end] if end < after else chunk.ends[after - 1]
    parts.append(chunk.data[at : chunk.offsets[row + 1]])
    return np.concatenate(parts).tobytes().decode()


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a document that repeats an earlier one."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
