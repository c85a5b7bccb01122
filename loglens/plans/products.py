"""Product reports: activity of every catalogue product, and products paid for together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.exprs import id_list
from loglens.sources.tables import read_table


def product_activity(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clicks, orders and payments of every product of ``catalog``, zero where there are none.

    Actions are counted per product before the join, which keeps the catalogue's side.
    """
    kinds = {
        "click_count": F.array("click_product_id"),
        "order_count": id_list("order_product_ids"),
        "pay_count": id_list("pay_product_ids"),
    }

    def tagged(kind: str) -> Column:
        ids = F.coalesce(kinds[kind], F.array().cast("array<bigint>"))
        return F.transform(ids, lambda i: F.struct(i.alias("product_id"), F.lit(kind).alias("kind")))

    touched = actions.select(F.inline(F.concat(*[tagged(kind) for kind in kinds])))
    counts = touched.groupBy("product_id").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])
    joined = counts.join(catalog, "product_id", "right")
    return joined.select("product_id", "product_name", *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in kinds])


def catalog_product_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of every catalogue product, also of those that nobody touched."""
    return product_activity(read_table(spark, data_dir, "user_actions"), read_table(spark, data_dir, "product_catalog"))


def bought_together(actions: DataFrame) -> DataFrame:
    """Every two products paid for in one session, with the baskets that hold both and each.

    A basket also pairs each product with itself; these rows count the single products, so
    one pass over the baskets gives all three figures.  Pairs are counted before the shuffle,
    and there are no more of them than the square of the range of products.
    """
    items = actions.select("session_id", F.explode(id_list("pay_product_ids")).alias("product")).where("product != -1")
    baskets = items.groupBy("session_id").agg(F.array_sort(F.collect_set("product")).alias("basket"))
    firsts = baskets.select("basket", F.posexplode("basket").alias("at", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("basket", F.col("at") + 1, F.size("basket"))).alias("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))
    single = counts.where("product_a = product_b")
    a = single.select("product_a", F.col("sessions").alias("a_sessions"))
    b = single.select("product_b", F.col("sessions").alias("b_sessions"))
    both = counts.where("product_a < product_b").join(a, "product_a").join(b, "product_b")
    return both.select("product_a", "product_b", "sessions", "a_sessions", "b_sessions")


def bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two products, in how many sessions both were paid for."""
    return bought_together(read_table(spark, data_dir, "user_actions"))


# the same results in DuckDB SQL, used by the tests

_LISTED = """
WITH t AS (SELECT session_id, 'order' AS kind, unnest(string_split(order_product_ids, ',')) AS id FROM user_actions
           UNION ALL SELECT session_id, 'pay', unnest(string_split(pay_product_ids, ',')) FROM user_actions
           UNION ALL SELECT session_id, 'click', CAST(click_product_id AS VARCHAR) FROM user_actions),
i AS (SELECT session_id, kind, CAST(trim(id) AS BIGINT) AS product FROM t WHERE regexp_full_match(trim(id), '-?[0-9]+'))
"""

CATALOG_PRODUCT_ACTIVITY_SQL = _LISTED + """
SELECT c.product_id, c.product_name, count(*) FILTER (WHERE kind = 'click') AS click_count,
       count(*) FILTER (WHERE kind = 'order') AS order_count, count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM (SELECT *, row_number() OVER () AS row_no FROM product_catalog) c LEFT JOIN i ON i.product = c.product_id
GROUP BY c.row_no, c.product_id, c.product_name
"""

BOUGHT_TOGETHER_SQL = _LISTED + """
, b AS (SELECT DISTINCT session_id, product FROM i WHERE kind = 'pay' AND product <> -1),
n AS (SELECT product, count(*) AS sessions FROM b GROUP BY product),
p AS (SELECT x.product AS a, y.product AS b, count(*) AS sessions
      FROM b x JOIN b y ON x.session_id = y.session_id AND x.product < y.product GROUP BY ALL)
SELECT p.a, p.b, p.sessions, na.sessions, nb.sessions FROM p JOIN n na ON na.product = p.a JOIN n nb ON nb.product = p.b
"""
