"""Reading the raw tables.

Every table is one Parquet file or folder named ``<name>.parquet`` under a data
folder.  Reading goes through ``spark.read.parquet`` so projections and filters
reach the scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loglens.session import prepare


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one raw table of the data folder."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))
