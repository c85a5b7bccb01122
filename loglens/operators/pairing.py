"""Pair two keyed streams once: each side holds at most one waiting row per key.

A row meeting a waiting row of the other side emits a pair and consumes it;
otherwise it waits, replacing any waiting row of its own side.  Nothing expires.

Replaying that state machine row by row would need every key's rows in one
task.  Instead the rows of a key are cut into *runs* of the same side.  A run
starts either from an empty state or with the other side's waiting row, which it
consumes with its first row; it ends with a waiting row unless it was a single
row that consumed one.  So runs of two or more rows always end waiting, and
single-row runs alternate.  Hence run k (k >= 2) pairs its first row with the
last row of run k-1 exactly when the distance from run k-1 back to the latest
"anchor" run (the first run, or any run of two or more rows) is even.  All of
it is computed with blocked scans (``operators.scan``), so a hot key spreads
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.scan import Scan, prefix_scan


def pair_once(
    events: DataFrame,
    key: str,
    side: str,
    order: Sequence[Column],
    block: Column,
    payload: Sequence[str],
) -> DataFrame:
    """Pairs of rows of side 0 and side 1 per key.

    ``events`` holds both sides; ``side`` is 0 or 1; ``order`` orders a key's rows
    (rows equal in it and in side are interchangeable copies) and ``block`` is a
    column that never decreases along it.  Returns ``key``, then ``a`` and ``b``
    structs of the ``payload`` columns of the side-0 and side-1 rows.

    Copies are first collapsed into one row with a multiplicity, so every later
    scan sees a strict order and places run boundaries identically.
    """
    ords = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    ord_names = [f"__o{i}" for i in range(len(ords))]
    base = events.select(key, F.col(side).alias("__side"), *ords, block.alias("__blk"), F.struct(*[F.col(p) for p in payload]).alias("__row"))
    collapsed = base.groupBy(key, "__side", *ord_names, "__blk").agg(
        F.count(F.lit(1)).alias("__copies"), F.first("__row").alias("__row")
    )
    strict = [F.col(c) for c in ord_names] + [F.col("__side")]
    first = prefix_scan(collapsed, [key], strict, F.col("__blk"), [Scan("__prev_side", "lag", F.col("__side"))])
    starts = first.withColumn(
        "__new_run", (F.col("__prev_side").isNull() | (F.col("__prev_side") != F.col("__side"))).cast("long")
    )
    numbered = prefix_scan(starts, [key], strict, F.col("__blk"), [Scan("__run", "sum", F.col("__new_run"))])

    pos = F.struct(*strict)
    runs = numbered.groupBy(key, "__run").agg(
        F.first("__side").alias("side"),
        F.sum("__copies").alias("__len"),
        F.min_by("__row", pos).alias("__first"),
        F.max_by("__row", pos).alias("__last"),
        F.min("__blk").alias("__blk"),
    )
    anchor = (F.col("__run") == 1) | (F.col("__len") >= 2)
    scanned = prefix_scan(
        runs,
        [key],
        [F.col("__run")],
        F.col("__blk"),
        [
            Scan("__anchor_before", "max", F.when(anchor, F.col("__run")), inclusive=False),
            Scan("__prev_last", "lag", F.col("__last")),
        ],
    )
    pairs = scanned.where((F.col("__run") >= 2) & ((F.col("__run") - 1 - F.col("__anchor_before")) % 2 == 0))
    a = F.when(F.col("side") == 1, F.col("__prev_last")).otherwise(F.col("__first"))
    b = F.when(F.col("side") == 1, F.col("__first")).otherwise(F.col("__prev_last"))
    return pairs.select(key, a.alias("a"), b.alias("b"))
