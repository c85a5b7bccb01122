"""Tables stored in a layout that later jobs rely on: days, user buckets or a total order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.exprs import action_ts
from loglens.plans.users import replace_catalog_table
from loglens.session import checkpoint_dir
from loglens.sources.files import fresh_folder, read_partitioned, write_partitioned
from loglens.sources.tables import read_table


def action_partition_repair_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Move late actions into the partition of their own day and drop those sent twice.

    Actions whose time can't be read stay where they are.  The table is written under
    ``output_dir`` (default: a new folder on shared storage) and read back.
    """
    actions = read_table(spark, data_dir, "user_actions")
    day = F.coalesce(F.date_format(action_ts("action_time"), "yyyy-MM-dd"), "date")
    path = output_dir or fresh_folder(spark, "repaired-actions")
    write_partitioned(actions.withColumn("date", day).distinct(), path, ["date"])
    return read_partitioned(spark, path, actions.schema, actions.columns)


def user_bucket_layout(spark: SparkSession, data_dir: str, buckets: int = 16, table: str = "actions_by_user") -> DataFrame:
    """Store the actions in user buckets; returns each user's bucket and number of actions.

    Spark knows the buckets of the catalog table, so grouping or joining it by user needs no
    shuffle.  A bucket with much traffic is written by several tasks, as several files.  The
    bucket returned is the one in the name of the file that holds the row.
    """
    actions = read_table(spark, data_dir, "user_actions")
    bucket = F.pmod(F.hash("user_id"), F.lit(buckets))
    spread = actions.withColumn("__bucket", bucket).hint("rebalance", F.col("__bucket")).drop("__bucket")
    stored = replace_catalog_table(spread, table, bucket_by=(buckets, "user_id"))
    found = F.regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast("int")
    return stored.groupBy("user_id", found.alias("bucket")).agg(F.count(F.lit(1)).alias("actions"))


def write_in_order(df: DataFrame, path: str, order: list, files: int | None = None) -> None:
    """Write ``df`` in one total order over several files, with each row's ``position`` from 1.

    Each file holds one range, found by sampling, and files follow on from each other by name.
    There are as many as shuffle partitions, or ``files``.  The ranges are checkpointed, so
    the counts that shift the positions belong to the very rows that are written.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = df.repartitionByRange(files, *order).sortWithinPartitions(*order)
    at = F.monotonically_increasing_id()  # the partition in the upper bits, the row in the lower 33
    placed = ranges.withColumn("__at", at).checkpoint()
    part = F.shiftright("__at", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("__part", F.coalesce(before, F.lit(0)).alias("__start"))
    row = F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))
    # One row for each file: broadcasting it leaves the rows where and as they are.
    joined = placed.withColumn("__part", part).join(F.broadcast(starts), "__part")
    joined.select((F.col("__start") + row + 1).alias("position"), *df.columns).write.mode("overwrite").parquet(path)


def sorted_order_export(spark: SparkSession, data_dir: str, output_dir: str | None = None, files: int | None = None) -> DataFrame:
    """Export all orders from the highest price to the lowest, over several files."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_totalprice")
    path = output_dir or fresh_folder(spark, "orders-by-price")
    write_in_order(orders, path, [F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey")], files)
    return spark.read.parquet(path)


# the same results in DuckDB SQL, used by the tests

ACTION_PARTITION_REPAIR_SQL = """
SELECT DISTINCT coalesce(strftime(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d'), date) AS date,
       user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id
FROM user_actions
"""

SORTED_ORDER_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS position, o_orderkey, o_totalprice FROM orders
"""
