"""Search reports: what sessions did after each keyword, and the keywords of each city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.aggregates import register_group_concat_distinct
from loglens.functions.exprs import action_ts
from loglens.operators.scan import Scan, prefix_scan
from loglens.sources.tables import read_table


def search_conversion(actions: DataFrame) -> DataFrame:
    """Per keyword: its searches and sessions, and the clicks, orders and payments it led to.

    An action belongs to the latest search of its session that is not after it; among
    searches of that second, to the smallest keyword.  Actions are first counted per session
    and second, which makes the order strict, then a blocked scan carries the latest search
    forward, so a session with a large share of all rows is spread over its hours.
    """
    product = F.col("click_product_id")
    base = actions.select(
        "session_id",
        action_ts("action_time").alias("ts"),
        "search_keyword",
        (product.isNotNull() & (product != -1)).cast("long").alias("click"),
        F.col("order_product_ids").isNotNull().cast("long").alias("order"),
        F.col("pay_product_ids").isNotNull().cast("long").alias("payment"),
    )
    searched = base.where(F.col("search_keyword").isNotNull()).groupBy("search_keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("session_id").alias("sessions")
    )
    seconds = base.where(F.col("ts").isNotNull()).groupBy("session_id", "ts").agg(
        F.min("search_keyword").alias("keyword"),
        F.sum("click").alias("clicks"),
        F.sum("order").alias("orders"),
        F.sum("payment").alias("payments"),
    )
    search = F.when(F.col("keyword").isNotNull(), F.struct("ts", "keyword"))
    latest = prefix_scan(seconds, ["session_id"], [F.col("ts")], F.date_trunc("hour", "ts"), [Scan("search", "max", search)])
    credited = latest.where(F.col("search").isNotNull()).groupBy(F.col("search.keyword").alias("search_keyword")).agg(
        *[F.sum(c).alias(c) for c in ("clicks", "orders", "payments")]
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("clicks", "orders", "payments")]
    return searched.join(credited, "search_keyword", "left").select("search_keyword", "searches", "sessions", *counts)


def search_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per keyword and what followed them in the same session."""
    return search_conversion(read_table(spark, data_dir, "user_actions"))


def city_search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct keywords searched in each city as one text, and how many there are.

    Uses the SQL aggregate ``group_concat_distinct``.  It takes a group as a whole, so it
    gets distinct keywords only: what its text must hold anyway, whatever the city's traffic.
    """
    register_group_concat_distinct(spark)
    return spark.sql(
        """
        SELECT city_id, group_concat_distinct(search_keyword) AS keywords, keyword_count
        FROM (SELECT *, count(search_keyword) OVER (PARTITION BY city_id) AS keyword_count
              FROM (SELECT DISTINCT city_id, search_keyword FROM {actions}))
        GROUP BY city_id, keyword_count
        """,
        actions=read_table(spark, data_dir, "user_actions"),
    ).select("city_id", "keywords", "keyword_count")


# the same results in DuckDB SQL, used by the tests

SEARCH_CONVERSION_SQL = """
WITH a AS (SELECT *, strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM user_actions),
s AS (SELECT session_id, ts, min(search_keyword) AS keyword FROM a WHERE search_keyword IS NOT NULL GROUP BY ALL),
c AS (SELECT s.keyword, count(*) FILTER (WHERE click_product_id <> -1) AS clicks, count(order_product_ids) AS orders,
             count(pay_product_ids) AS payments
      FROM a ASOF JOIN s ON a.session_id = s.session_id AND a.ts >= s.ts GROUP BY ALL),
k AS (SELECT search_keyword, count(*) AS searches, count(DISTINCT session_id) AS sessions
      FROM a WHERE search_keyword IS NOT NULL GROUP BY ALL)
SELECT search_keyword, searches, sessions, coalesce(clicks, 0), coalesce(orders, 0), coalesce(payments, 0)
FROM k LEFT JOIN c ON k.search_keyword = c.keyword
"""

CITY_SEARCH_KEYWORDS_SQL = """
SELECT city_id, coalesce(string_agg(DISTINCT search_keyword, ',' ORDER BY search_keyword), '') AS keywords,
       count(DISTINCT search_keyword) AS keyword_count
FROM user_actions GROUP BY city_id
"""
