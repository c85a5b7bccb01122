"""Hard negatives for contrastive training, found by coordinate pruning.

An anchor's positives are the rows of its own label with the highest inner products.  Its
hard negatives are the rows of other labels that score nearly as high as a positive, but
clearly less.

Rows lie in buckets of similar length.  Each bucket keeps a sorted list of its directions per
coordinate.  A score to reach bounds the angle between the anchor and a row, and so the values
that a row may have at the anchor's largest coordinates: these ranges are looked up in the
sorted lists, and the rows within all of them are verified exactly.  Scores are integers, so
results don't depend on the order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.session import checkpoint_dir

BUCKET_ROWS = 4096
ANCHORS = 10_000
"""Anchors that are searched for at once, about; only these are sent to all executors."""
FOCUS = 3
"""Coordinates whose ranges are intersected: the largest ones of each anchor."""
_TOGETHER = 256
_ALL = 1 << 62
_BUCKET = "ids array<long>, labels array<long>, cells binary, lists binary"


class Queries(NamedTuple):
    """Rows to search for: the best ones that score from ``low`` to ``high`` with an anchor."""

    anchors: np.ndarray
    labels: np.ndarray
    cells: np.ndarray  #: (query, coordinate)
    positives: np.ndarray
    low: np.ndarray
    high: np.ndarray


def usable_rows(rows: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, cells) with integer components: ``floor(scale * x)``.

    Rows without id, label or vector are left out, and so are those with a component that is
    null or not finite, or with a length of 2^31 or more after scaling, whose scores don't fit
    in 64 bits.  An id that occurs again counts once, with its smallest label and vector.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), scaled.alias("scaled"))
    squares = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)
    rows = rows.where("vec_id is not null and label is not null").where(squares < 2.0**61)
    cells = F.transform("scaled", lambda x: F.floor(x).cast("int"))
    found = rows.groupBy("vec_id").agg(F.min(F.struct("label", cells.alias("cells"))).alias("row"))
    return found.select("vec_id", "row.*")


def _matrix(cells: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = np.diff(cells.offsets.to_numpy())
    out = np.zeros((len(sizes), max(sizes.max(initial=0), 1)), np.int32)
    out[np.arange(out.shape[1]) < sizes[:, None]] = cells.flatten().to_numpy()
    return out


def _directions(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((cells.astype(np.float64) ** 2).sum(axis=1))
    return cells / np.maximum(lengths, 1)[:, None], lengths


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows, which come by length, into buckets with a sorted list per coordinate."""
    held: list[pa.RecordBatch] = []

    def bucket(rows: pa.Table) -> pa.RecordBatch:
        ids, labels, cells = (rows[c].combine_chunks() for c in ("vec_id", "label", "cells"))
        cells = _matrix(cells)
        lists = np.argsort(_directions(cells)[0], axis=0).astype(np.uint16).T
        row = {"ids": [ids], "labels": [labels], "cells": [cells.tobytes()], "lists": [lists.tobytes()]}
        return pa.RecordBatch.from_pylist([{k: v[0].to_pylist() if isinstance(v[0], pa.Array) else v[0] for k, v in row.items()}], _SCHEMA)

    for batch in batches:
        held.append(batch)
        while sum(b.num_rows for b in held) >= BUCKET_ROWS:
            rows = pa.Table.from_batches(held)
            yield bucket(rows.slice(0, BUCKET_ROWS))
            held = rows.slice(BUCKET_ROWS).to_batches()
    if any(b.num_rows for b in held):
        yield bucket(pa.Table.from_batches(held))


_SCHEMA = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("cells", pa.binary()), ("lists", pa.binary())])


def length_buckets(rows: DataFrame) -> DataFrame:
    """The search index: one row per bucket of up to ``BUCKET_ROWS`` rows of similar length."""
    length = F.aggregate("cells", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = rows.withColumn("length", length).repartitionByRange(F.desc("length"), "vec_id")
    rows = rows.sortWithinPartitions(F.desc("length"), "vec_id")
    return rows.select("vec_id", "label", "cells").mapInArrow(_buckets, _BUCKET).checkpoint()


def feasible(queries: np.ndarray, floor: np.ndarray, values: np.ndarray, lists: np.ndarray, longest: float):
    """Per query, where its focus coordinates' feasible values begin and end in their lists.

    ``values`` are the directions of a bucket's rows, ``lists`` their order per coordinate.
    Returns (focus coordinates, begins, ends), each of shape (query, focus).
    """
    directions, lengths = _directions(queries)
    # A row no longer than ``longest`` reaches the floor only within this angle.
    least = np.where(floor > 0, floor / np.maximum(lengths * longest, 1e-9), -1)
    angle = np.where(least > 1 + 1e-9, -1, np.arccos(np.clip(least - 1e-9, -1, 1)))
    focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS]
    own = np.arccos(np.clip(np.take_along_axis(directions, focus, 1), -1, 1))
    low = np.cos(np.minimum(own + angle[:, None], np.pi)) - 1e-9
    high = np.cos(np.maximum(own - angle[:, None], 0)) + 1e-9
    begins, ends = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
    for f in np.unique(focus):
        if f < values.shape[1]:
            sorted_values, at = values[lists[f], f], focus == f
            begins[at] = np.searchsorted(sorted_values, low[at], "left")
            ends[at] = np.searchsorted(sorted_values, high[at], "right")
        else:  # the bucket's vectors are shorter: zero at this coordinate
            ends[focus == f] = np.where((low <= 0) & (high >= 0), len(values), 0)[focus == f]
    ends[angle < 0] = begins[angle < 0]
    return focus, begins, ends


def _scores(queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
    width = min(queries.shape[1], cells.shape[1])
    queries, cells = queries[:, :width], cells[:, :width]
    most = np.abs(queries).max(initial=0) * float(np.abs(cells).max(initial=0)) * width
    kind = np.float64 if most < 2**53 else np.int64  # both exact; the first is faster
    return (queries.astype(kind) @ cells.astype(kind).T).astype(np.int64)


def _candidates(queries: np.ndarray, floor: np.ndarray, cells: np.ndarray, lists: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query, row, score) of all rows of a bucket that reach the queries' floors."""
    values, lengths = _directions(cells)
    focus, begins, ends = feasible(queries, floor, values, lists, lengths.max(initial=0))
    counts = ends - begins
    live = counts.min(axis=1) > 0
    narrow = live & (counts.min(axis=1) < len(cells) / 4)
    for q in np.flatnonzero(narrow):
        first, *others = np.argsort(counts[q])
        rows = lists[focus[q, first], begins[q, first] : ends[q, first]]
        for k in others:
            if counts[q, k] < len(cells) and focus[q, k] < values.shape[1]:
                own, order = values[rows, focus[q, k]], lists[focus[q, k]]
                low, high = values[order[[begins[q, k], ends[q, k] - 1]], focus[q, k]]
                rows = rows[(own >= low) & (own <= high)]
        scores = _scores(queries[q : q + 1], cells[rows])[0]
        good = scores >= floor[q]
        yield np.full(good.sum(), q), rows[good], scores[good]
    wide = np.flatnonzero(live & ~narrow)
    for some in np.split(wide, range(_TOGETHER, len(wide), _TOGETHER)):
        scores = _scores(queries[some], cells)  # most rows are feasible: verify them together
        q, rows = np.nonzero(scores >= floor[some][:, None])
        yield some[q], rows, scores[q, rows]


def _search(buckets: DataFrame, queries: Queries, most: int, same_label: bool) -> DataFrame:
    """(anchor_id, positive_id, positive_score, vec_id, score, place): each query's best rows."""
    shared = buckets.sparkSession.sparkContext.broadcast(queries)
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        floor = asked.low.copy()
        best = [np.zeros(0, np.int64)] * 3  # query, id, score
        held: list[list[np.ndarray]] = []

        def keep_best() -> None:
            found = [np.concatenate(c) for c in zip(best, *held, strict=True)]
            order = np.lexsort((found[1], -found[2], found[0]))
            found = [a[order] for a in found]
            place = np.arange(len(order)) - np.searchsorted(found[0], found[0])
            best[:] = [a[place < most] for a in found]
            full = place == most - 1
            floor[found[0][full]] = np.maximum(floor[found[0][full]], found[2][full])
            held.clear()

        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels = (batch[c][i].values.to_numpy() for c in ("ids", "labels"))
                cells = np.frombuffer(batch["cells"][i].as_buffer(), np.int32).reshape(len(ids), -1)
                lists = np.frombuffer(batch["lists"][i].as_buffer(), np.uint16).reshape(-1, len(ids))
                for q, rows, scores in _candidates(asked.cells, floor, cells, lists):
                    good = (labels[rows] == asked.labels[q]) == same_label
                    good &= (ids[rows] != asked.anchors[q]) & (scores <= asked.high[q])
                    held.append([q[good], ids[rows][good], scores[good]])
                    if sum(len(h[0]) for h in held) > 1_000_000:
                        keep_best()
                keep_best()
        q, ids, scores = best
        columns = [asked.anchors[q], asked.positives[q], asked.high[q], ids, scores]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    found = buckets.mapInArrow(run, ", ".join(f"{n} long" for n in names))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def _near_positives(anchors: pa.Table, buckets: DataFrame, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    ids, labels = (anchors[c].to_numpy() for c in ("vec_id", "label"))
    cells = _matrix(anchors["cells"].combine_chunks())
    everything = np.full(len(ids), _ALL)
    own = Queries(ids, labels, cells, ids, -everything, everything)
    found = _search(buckets, own, positives, True).select("anchor_id", "vec_id", "score").toArrow()
    order = np.argsort(ids)
    at = order[np.searchsorted(ids, found["anchor_id"].to_numpy(), sorter=order)]
    # Whole scores from low % to high % of the positive's; only rows in between are looked for.
    score = found["score"].to_numpy()
    least, most = -((-score * low) // 100), score * high // 100
    asked = Queries(ids[at], labels[at], cells[at], found["vec_id"].to_numpy(), least, most)
    near = _search(buckets, asked, negatives, False).drop("positive_score")
    score = F.broadcast(buckets.sparkSession.createDataFrame(found.rename_columns(["anchor_id", "positive_id", "positive_score"])))
    return near.join(score, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Per anchor and positive, up to ``negatives`` rows of other labels that are nearly as close.

    ``rows`` has vec_id, label and embedding; ``anchors`` is a condition on vec_id.  Components
    are scaled and rounded down to integers.  A row's score is its inner product with the
    anchor; higher scores come first, equal ones by smaller vec_id.  The positives are the
    first rows of the anchor's label; a negative scores ``low`` to ``high`` percent of its
    positive.  Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  For rows that take no part see ``usable_rows``; vectors of fewer
    components than others count as filled up with zeros.  An empty table gives no rows.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    usable = usable_rows(rows, scale).checkpoint()
    buckets = length_buckets(usable)
    chosen = usable.where(anchors)
    rounds = chosen.count() // ANCHORS + 1
    found = []
    for i in range(rounds):
        some = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == i).toArrow()
        near = _near_positives(some, buckets, positives, negatives, low, high)
        found.append(near.checkpoint() if rounds > 1 else near)
    return reduce(DataFrame.union, found)
