"""Named aggregate expressions shared by the reports."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def group_concat_distinct(c: str | Column, sep: str = ",") -> Column:
    """The distinct non-null values of a group, sorted and joined by ``sep``.

    A true set (``collect_set``), merged map-side, so ``1`` is never lost next to ``12``.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.array_join(F.array_sort(F.collect_set(col.cast("string"))), sep)


def register_group_concat_distinct(spark: SparkSession) -> None:
    """Offer ``group_concat_distinct(text)`` as an aggregate in SQL queries of this session.

    A session can only name its own aggregates as vectorised functions, which see a whole
    group at once: give it distinct rows where groups are large.
    """

    @F.pandas_udf("string")
    def concat(values: pd.Series) -> str:
        return ",".join(sorted(values.dropna().unique()))

    spark.udf.register("group_concat_distinct", concat)
