"""Ordered per-key scans (running sums, row numbers, running maxima, previous values)
that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, so a hot key (a crawler account, one busy topic partition) serialises the
whole job.  ``prefix_scan`` splits each key's rows into *blocks*: consecutive
slices of the order, for example arrival time truncated to the hour.  It then

1. aggregates every (key, block) once: block totals, maxima, row counts, last values
   (a partial aggregate, cheap to shuffle);
2. computes exclusive prefixes over the blocks of each key; a key has one row per
   non-empty block, so even a hot key's prefix window is small;
3. joins those offsets back and finishes the scan inside each (key, block) window,
   so a hot key's rows spread over as many tasks as it has blocks.

The block column must never decrease along the order.  Using the leading order
column (or a truncation of it) guarantees that.  When one scan's output feeds
another, the order must be strict (no ties between different rows), because
each scan sorts on its own and may break ties differently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scan:
    """One scan output.

    ``op`` is ``sum`` (running sum), ``max`` (running maximum), ``count`` (running
    row count, i.e. the 1-based row number when inclusive) or ``lag`` (the value of
    the previous row of the key, null for the first).  ``inclusive`` decides whether
    the current row takes part (``lag`` is always exclusive).
    """

    name: str
    op: str
    value: Column | None = None
    inclusive: bool = True


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    block: Column,
    scans: Sequence[Scan],
) -> DataFrame:
    """Add one column per ``Scan`` computed along ``order`` within each key.

    ``order`` must be a total order within a key.  Null keys form their own group.
    """
    keys = list(keys)
    blk = "__scan_blk"
    base = df.withColumn(blk, block)
    for i, s in enumerate(scans):
        if s.op != "count":
            base = base.withColumn(f"__scan_v{i}", s.value)

    # 1. one row per (key, block)
    order_struct = F.struct(*order)
    aggs = []
    for i, s in enumerate(scans):
        v = F.col(f"__scan_v{i}") if s.op != "count" else None
        if s.op == "sum":
            aggs.append(F.sum(v).alias(f"__scan_b{i}"))
        elif s.op == "max":
            aggs.append(F.max(v).alias(f"__scan_b{i}"))
        elif s.op == "count":
            aggs.append(F.count(F.lit(1)).alias(f"__scan_b{i}"))
        elif s.op == "lag":
            aggs.append(F.max_by(F.struct(v.alias("v")), order_struct).alias(f"__scan_b{i}"))
        else:
            raise ValueError(f"unknown scan op {s.op!r}")
    per_block = base.groupBy(*keys, blk).agg(*aggs)

    # 2. exclusive prefixes over the blocks of a key
    wb = Window.partitionBy(*keys).orderBy(blk)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.col(k).alias(f"__scan_k{j}") for j, k in enumerate(keys)] + [F.col(blk).alias("__scan_kb")]
    for i, s in enumerate(scans):
        b = F.col(f"__scan_b{i}")
        if s.op in ("sum", "count"):
            offsets.append(F.sum(b).over(before).alias(f"__scan_o{i}"))
        elif s.op == "max":
            offsets.append(F.max(b).over(before).alias(f"__scan_o{i}"))
        else:
            offsets.append(F.lag(b, 1).over(wb).getField("v").alias(f"__scan_o{i}"))
    prefix = per_block.select(*offsets)

    # 3. join the offsets back; null-safe so null keys and blocks find theirs
    cond = [base[k].eqNullSafe(prefix[f"__scan_k{j}"]) for j, k in enumerate(keys)]
    cond.append(base[blk].eqNullSafe(prefix["__scan_kb"]))
    joined = base.join(prefix, cond, "inner").drop(*[f"__scan_k{j}" for j in range(len(keys))], "__scan_kb")

    wi = Window.partitionBy(*keys, blk).orderBy(*order)
    upto = wi.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto_prev = wi.rowsBetween(Window.unboundedPreceding, -1)
    out = joined
    for i, s in enumerate(scans):
        off = F.col(f"__scan_o{i}")
        frame = upto if s.inclusive else upto_prev
        if s.op == "sum":
            inner = F.sum(F.col(f"__scan_v{i}")).over(frame)
            val = F.coalesce(off, F.lit(0)) + F.coalesce(inner, F.lit(0))
        elif s.op == "count":
            inner = F.count(F.lit(1)).over(frame)
            val = F.coalesce(off, F.lit(0)) + inner
        elif s.op == "max":
            inner = F.max(F.col(f"__scan_v{i}")).over(frame)
            val = F.greatest(off, inner)
        else:
            first = F.row_number().over(wi) == 1
            val = F.when(first, off).otherwise(F.lag(F.col(f"__scan_v{i}"), 1).over(wi))
        out = out.withColumn(s.name, val)
    drop = [blk] + [c for c in out.columns if c.startswith("__scan_")]
    return out.drop(*drop)
