"""Labelling rows by rules and selecting by label (a split stream in one pass)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_rows(df: DataFrame, rules: Mapping[str, Column], column: str = "labels") -> DataFrame:
    """Add an array of the labels whose rule holds for each row (null rules do not hold)."""
    tags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return df.withColumn(column, F.filter(F.array(*tags), lambda t: t.isNotNull()))


def split_select(df: DataFrame, rules: Mapping[str, Column], labels: Sequence[str], column: str = "labels") -> DataFrame:
    """Rows carrying at least one of ``labels`` (for example the even, the odd, or both)."""
    labelled = label_rows(df, rules, column)
    wanted = F.array(*[F.lit(x) for x in labels])
    return labelled.where(F.arrays_overlap(F.col(column), wanted))
