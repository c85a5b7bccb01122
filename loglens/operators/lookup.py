"""Lookups against dimension tables.

Whether a dimension is broadcast is left to Spark, which knows its size in bytes, before
or while the query runs; adaptive execution also splits the partitions of busy keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def last_per_key(dim: DataFrame, key: str, order: Column, values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that is last by ``order``.

    A partial aggregate, so duplicated keys collapse before the shuffle.
    """
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), order).alias("__last")
    return dim.groupBy(key).agg(picked).select(key, *[F.col("__last")[v].alias(v) for v in values])


def lookup(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Join a fact table to a dimension with unique keys; facts never multiply."""
    return fact.join(dim, [on] if isinstance(on, str) else list(on), how)
