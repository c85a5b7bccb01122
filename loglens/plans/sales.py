"""Order and line-item jobs: the sales summary tables of the dashboard and the
classic join and per-key patterns over orders, line items, parts and customers.

Money is summed as ``decimal(38,10)`` and rounded to ``decimal(18,2)`` at the end,
so the totals are exact and never depend on the order rows were added in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.lookup import last_per_key, lookup
from loglens.sources.tables import read_table


def money_sum(c: str):
    return F.sum(F.col(c).cast("decimal(38,10)"))


def to_money(c):
    return F.round(c, 2).cast("decimal(18,2)")


def daily_sales(orders: DataFrame) -> DataFrame:
    day = F.to_date("o_orderdate")
    per = orders.where(F.col("o_orderdate").isNotNull()).groupBy(day.alias("dt")).agg(
        F.count(F.lit(1)).alias("gmv_count"), money_sum("o_totalprice").alias("__amt")
    )
    return per.select("dt", "gmv_count", to_money(F.col("__amt")).alias("gmv_amount"))


def gmv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and amount per order date."""
    return daily_sales(read_table(spark, data_dir, "orders"))


def quarterly_sales(daily: DataFrame) -> DataFrame:
    label = F.concat(F.year("dt").cast("string"), F.lit("Q"), F.quarter("dt").cast("string"))
    per = daily.groupBy(label.alias("quarter")).agg(
        F.sum("gmv_count").alias("gmv_count"), F.sum("gmv_amount").alias("__amt")
    )
    return per.select("quarter", F.col("gmv_count").cast("long"), F.col("__amt").cast("decimal(18,2)").alias("gmv_amount"))


def gmv_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and amount per calendar quarter, labelled like 2019Q1."""
    return quarterly_sales(gmv_daily(spark, data_dir))


def sales_by_province(orders: DataFrame, customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Order amount per province (the customer's nation), inner joins throughout.

    Orders are first reduced to one row per customer, so only those sums meet the
    customer table; the nation table is tiny and broadcast after a size check.
    """
    per_customer = orders.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n"), money_sum("o_totalprice").alias("amt"))
    joined = per_customer.join(customers.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
    with_nation = lookup(joined, nations.select(F.col("n_nationkey").alias("c_nationkey"), "n_name"), "c_nationkey", "inner")
    per = with_nation.groupBy(F.col("n_name").alias("province")).agg(F.sum("n").alias("orders"), F.sum("amt").alias("__amt"))
    return per.select("province", F.col("orders").cast("long"), to_money(F.col("__amt")).alias("gmv"))


def gmv_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order amount per province."""
    return sales_by_province(
        read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "nation")
    )


def priciest_item_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price of each order's most expensive line (a partial max aggregate)."""
    items = read_table(spark, data_dir, "lineitem")
    return items.groupBy("l_orderkey").agg(F.max("l_extendedprice").alias("max_price"))


def part_names(parts: DataFrame) -> DataFrame:
    """One name per part key: the row later in file order wins."""
    order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return last_per_key(parts, "p_partkey", order, ["p_name"])


def broadcast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line item with its part name; never drops or multiplies line items."""
    items = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey")
    names = part_names(read_table(spark, data_dir, "part")).withColumnRenamed("p_partkey", "l_partkey")
    return lookup(items, names, "l_partkey", "left").select("l_orderkey", "l_linenumber", "l_partkey", "p_name")


def full_join_nulls_aside(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Full outer equi-join in which rows with a null key skip the shuffle.

    Null keys never match, but a shuffle join would still send all of them to one
    partition; here they are added back unmatched instead.
    """
    lk, rk = F.col(left_key), F.col(right_key)
    matched = left.where(lk.isNotNull()).join(right.where(rk.isNotNull()), lk == rk, "full")
    left_nulls = left.where(lk.isNull())
    right_nulls = right.where(rk.isNull())
    return matched.unionByName(left_nulls, allowMissingColumns=True).unionByName(right_nulls, allowMissingColumns=True)


def customer_orders_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of customers and orders on the customer key."""
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_name")
    orders = read_table(spark, data_dir, "orders").select("o_custkey", "o_orderkey", "o_totalprice")
    joined = full_join_nulls_aside(customers, orders, "c_custkey", "o_custkey")
    return joined.select(
        F.coalesce("c_custkey", "o_custkey").alias("custkey"), "c_name", "o_orderkey", "o_totalprice"
    )


# the same results in DuckDB SQL, used by the tests

GMV_DAILY_SQL = """
SELECT CAST(o_orderdate AS DATE) AS dt, count(*) AS gmv_count,
       CAST(round(sum(CAST(o_totalprice AS DECIMAL(38, 10))), 2) AS DECIMAL(18, 2)) AS gmv_amount
FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1
"""

GMV_QUARTERLY_SQL = f"""
WITH d AS ({GMV_DAILY_SQL})
SELECT CAST(year(dt) AS VARCHAR) || 'Q' || CAST(quarter(dt) AS VARCHAR) AS quarter,
       CAST(sum(gmv_count) AS BIGINT) AS gmv_count, CAST(sum(gmv_amount) AS DECIMAL(18, 2)) AS gmv_amount
FROM d GROUP BY 1
"""

GMV_BY_PROVINCE_SQL = """
SELECT n.n_name AS province, count(*) AS orders,
       CAST(round(sum(CAST(o.o_totalprice AS DECIMAL(38, 10))), 2) AS DECIMAL(18, 2)) AS gmv
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY 1
"""

PRICIEST_ITEM_PER_ORDER_SQL = "SELECT l_orderkey, max(l_extendedprice) AS max_price FROM lineitem GROUP BY 1"

BROADCAST_LOOKUP_SQL = """
WITH p AS (SELECT p_partkey, arg_max(p_name, pos) AS p_name
           FROM (SELECT *, row_number() OVER () AS pos FROM part) GROUP BY p_partkey)
SELECT l.l_orderkey, l.l_linenumber, l.l_partkey, p.p_name FROM lineitem l LEFT JOIN p ON l.l_partkey = p.p_partkey
"""

CUSTOMER_ORDERS_FULL_JOIN_SQL = """
SELECT coalesce(c.c_custkey, o.o_custkey) AS custkey, c.c_name, o.o_orderkey, o.o_totalprice
FROM customer c FULL OUTER JOIN orders o ON c.c_custkey = o.o_custkey
"""
