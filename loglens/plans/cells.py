"""Wide-column table work on an ordinary table of cells.

A cell is ``(row_key, family, qualifier, version, value)``, for example an export
of a column-family store.  These jobs apply the store's read rules with plain
DataFrame operations: versions per family, deletes that remove only the newest
version, row assembly, cell filters and column copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.ranking import top_n_per_group

CELL_KEY = ["row_key", "family", "qualifier"]
MAX_VERSIONS = {"act": 3, "geo": 1}


def collapse_versions(cells: DataFrame) -> DataFrame:
    """Cells equal in row key, column and version collapse to one; the larger value wins."""
    return cells.groupBy(*CELL_KEY, "version").agg(F.max("value").alias("value"))


def latest_cells(cells: DataFrame, max_versions: dict[str, int] = MAX_VERSIONS, default_versions: int = 1) -> DataFrame:
    """The newest ``max_versions[family]`` versions of each cell."""
    collapsed = collapse_versions(cells)
    limit = max([default_versions, *max_versions.values()])
    ranked = top_n_per_group(collapsed, CELL_KEY, [F.col("version").desc()], limit, rank_col="__v")
    allowed = F.lit(default_versions)
    for fam, n in max_versions.items():
        allowed = F.when(F.col("family") == fam, F.lit(n)).otherwise(allowed)
    return ranked.where(F.col("__v") <= allowed).select(*CELL_KEY, "version", "value")


def apply_deletes(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove, for each deleted (row_key, family, qualifier), only its newest version.

    The newest version of each deleted column is a partial max aggregate, so a
    row with very many versions is never sorted in one task.
    """
    collapsed = collapse_versions(cells)
    targets = collapsed.join(deletes.select(*CELL_KEY).distinct(), CELL_KEY, "left_semi")
    gone = targets.groupBy(*CELL_KEY).agg(F.max("version").alias("version"))
    return collapsed.join(gone, [*CELL_KEY, "version"], "left_anti")


def _newest(family: str, qualifier: str) -> Column:
    is_col = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return F.max_by(F.when(is_col, F.col("value")), F.when(is_col, F.col("version")))


def assemble_rows(cells: DataFrame, columns: Sequence[tuple[str, str, str]], keys: DataFrame | None = None) -> DataFrame:
    """One row per row key with the newest value of each listed column.

    ``columns`` holds (output name, family, qualifier).  With ``keys`` (a frame
    with ``row_key``) only those rows are read, through a semi-join.
    """
    if keys is not None:
        cells = cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    collapsed = collapse_versions(cells)
    return collapsed.groupBy("row_key").agg(*[_newest(f, q).alias(name) for name, f, q in columns])


ROW_COLUMNS = [("page", "act", "page"), ("city", "geo", "city")]


def filter_cells(cells: DataFrame, filters: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Cells passing at least one filter.

    A filter is (field, test, operand): field ``row_key`` with test ``prefix``,
    ``less`` or ``contains``; field ``family`` or ``qualifier`` with ``eq`` or
    ``prefix``.  All tests are case-sensitive.
    """
    cond = F.lit(False)
    for field, test, operand in filters:
        c = F.col(field)
        if test == "prefix":
            t = c.startswith(operand)
        elif test == "less":
            t = c < F.lit(operand)
        elif test == "contains":
            t = c.contains(operand)
        elif test == "eq":
            t = c == F.lit(operand)
        else:
            raise ValueError(f"unknown cell filter test {test!r}")
        cond = cond | t
    return collapse_versions(cells).where(cond)


def filter_rows_by_cell(cells: DataFrame, family: str, qualifier: str, pattern: str, columns=ROW_COLUMNS) -> DataFrame:
    """Whole rows whose newest value in one column matches ``pattern``; rows without it pass.

    The tested column is assembled in the same aggregation as the output columns.
    """
    rows = assemble_rows(cells, [*columns, ("__probe", family, qualifier)])
    keep = F.col("__probe").isNull() | F.col("__probe").rlike(pattern)
    return rows.where(keep).drop("__probe")


def copy_columns(cells: DataFrame, columns: Sequence[tuple[str, str]], target: str | None = None) -> DataFrame:
    """The cells of the chosen columns, all versions.

    With a ``target`` they are written there, one folder per column, and read back.  A copied
    column replaces what the target holds of it; other columns of the target stay.
    """
    cond = F.lit(False)
    for fam, qual in columns:
        cond = cond | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    copied = collapse_versions(cells).where(cond)
    if target is not None:
        writer = copied.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("family", "qualifier").parquet(target)
        back = copied.sparkSession.read.schema(copied.schema).parquet(target)
        return back.where(cond).select(*copied.columns)
    return copied
