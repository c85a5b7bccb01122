"""Warehouse KPI tables behind the dashboard: active devices, retention, daily
conversion and sales, and a city-by-day activity grid.

Device activity comes from start lines of the tracking logs.  Distinct counts
over growing periods (week so far, month so far) are computed without any
per-date distinct over a growing set: each device's first active date within a
period is found once, then a running sum of those first appearances over a date
spine gives the period-so-far count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.plans import sales
from loglens.plans.tracking import start_lines
from loglens.sources.files import fresh_folder
from loglens.sources.tables import read_table


def device_activity(lines: DataFrame) -> DataFrame:
    """Distinct (mid, dt) device-days from start lines."""
    return start_lines(lines).select("mid", F.to_date(F.timestamp_millis("t")).alias("dt")).distinct()


def date_spine(activity: DataFrame) -> DataFrame:
    """Every date from the first to the last activity date (one generated row per date)."""
    bounds = activity.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("dt"))


def _first_in_period(activity: DataFrame, period_start, name: str) -> DataFrame:
    firsts = activity.groupBy("mid", period_start.alias("__p")).agg(F.min("dt").alias("dt"))
    return firsts.groupBy("dt").agg(F.count(F.lit(1)).alias(name))


def active_device_counts(activity: DataFrame) -> DataFrame:
    """Per date: devices active that day, in the week so far (from Monday) and the month so far."""
    spine = date_spine(activity)
    day = activity.groupBy("dt").agg(F.count(F.lit(1)).alias("day_count"))
    week_start = F.date_sub(F.col("dt"), F.weekday(F.col("dt")))
    month_start = F.trunc(F.col("dt"), "MM")
    new_wk = _first_in_period(activity, week_start, "__new_wk")
    new_mn = _first_in_period(activity, month_start, "__new_mn")
    joined = spine.join(day, "dt", "left").join(new_wk, "dt", "left").join(new_mn, "dt", "left")
    run_wk = Window.partitionBy(week_start).orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    run_mn = Window.partitionBy(month_start).orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "dt",
        F.coalesce("day_count", F.lit(0)).cast("long").alias("day_count"),
        F.sum(F.coalesce("__new_wk", F.lit(0))).over(run_wk).cast("long").alias("wk_count"),
        F.sum(F.coalesce("__new_mn", F.lit(0))).over(run_mn).cast("long").alias("mn_count"),
        F.when(F.dayofweek("dt") == 1, "Y").otherwise("N").alias("is_weekend"),
        F.when(F.last_day("dt") == F.col("dt"), "Y").otherwise("N").alias("is_monthend"),
    )


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_activity(read_table(spark, data_dir, "tracking_log_lines"))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active devices per date, week so far and month so far, with period-end flags."""
    return active_device_counts(_activity(spark, data_dir))


def series_of(summary: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The dashboard series: the ten days up to ``as_of``, and the newest row plus
    the period ends among the latest 63 (weeks) or 270 (months) rows.

    The summary has one row per calendar day, so its ranking window is small.
    One pass: each row emits the grains it belongs to, then one explode.
    """
    rows = summary if as_of is None else summary.where(F.col("dt") <= F.to_date(F.lit(str(as_of))))
    newest = Window.partitionBy(F.lit(0)).orderBy(F.col("dt").desc())
    last = F.max("dt").over(Window.partitionBy(F.lit(0))) if as_of is None else F.to_date(F.lit(str(as_of)))
    ranked = rows.withColumn("__rn", F.row_number().over(newest)).withColumn("__last", last)
    rn = F.col("__rn")
    grains = F.array(
        F.when(F.col("dt") >= F.date_sub("__last", 9), F.struct(F.lit("day").alias("grain"), F.col("day_count").alias("active"))),
        F.when((rn <= 63) & ((rn == 1) | (F.col("is_weekend") == "Y")), F.struct(F.lit("week").alias("grain"), F.col("wk_count").alias("active"))),
        F.when((rn <= 270) & ((rn == 1) | (F.col("is_monthend") == "Y")), F.struct(F.lit("month").alias("grain"), F.col("mn_count").alias("active"))),
    )
    exploded = ranked.select("dt", F.explode(F.filter(grains, lambda g: g.isNotNull())).alias("g"))
    return exploded.select(F.col("g.grain").alias("grain"), "dt", F.col("g.active").alias("active"))


def active_user_series(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Dashboard series of active devices up to ``as_of`` (default: the last date)."""
    return series_of(active_users(spark, data_dir), as_of)


def retention(activity: DataFrame, days: int = 6) -> DataFrame:
    """Per first-seen date and k = 1..days: new devices and how many were active k days later.

    Rows exist for every cohort and k whose stat date is not after the last
    activity date, including zero counts.
    """
    first = activity.groupBy("mid").agg(F.min("dt").alias("create_date"))
    cohorts = first.groupBy("create_date").agg(F.count(F.lit(1)).alias("new_mid_count"))
    last_date = activity.agg(F.max("dt")).scalar()
    grid = cohorts.select("create_date", "new_mid_count", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("retention_day"))
    grid = grid.where(F.date_add("create_date", F.col("retention_day")) <= last_date)
    back = activity.join(first, "mid").select("create_date", F.datediff("dt", "create_date").alias("retention_day"))
    counts = back.where(F.col("retention_day").between(1, days)).groupBy("create_date", "retention_day").agg(
        F.count(F.lit(1)).alias("retention_count")
    )
    joined = grid.join(counts, ["create_date", "retention_day"], "left")
    return joined.select(
        F.date_add("create_date", F.col("retention_day")).alias("stat_date"),
        "create_date",
        F.col("retention_day").cast("int").alias("retention_day"),
        "new_mid_count",
        F.coalesce("retention_count", F.lit(0)).cast("long").alias("retention_count"),
        (F.coalesce("retention_count", F.lit(0)) / F.col("new_mid_count")).alias("retention_ratio"),
    )


def retention_rates(spark: SparkSession, data_dir: str, days: int = 6) -> DataFrame:
    """Retention of new devices 1 to 6 days after their first day."""
    return retention(_activity(spark, data_dir), days)


def retention_pivot(rates: DataFrame, days: int = 6) -> DataFrame:
    """One row per cohort with a day-1 row: its size and the day-1..days ratios (0 when missing)."""
    day = F.col("retention_day")
    aggs = [F.max(F.when(day == 1, F.col("new_mid_count"))).alias("new_mid_count")]
    aggs += [F.coalesce(F.max(F.when(day == k, F.col("retention_ratio"))), F.lit(0.0)).alias(f"d{k}") for k in range(1, days + 1)]
    pivoted = rates.groupBy("create_date").agg(*aggs)
    return pivoted.where(F.col("new_mid_count").isNotNull())


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention pivoted to one row per cohort."""
    return retention_pivot(retention_rates(spark, data_dir))


def conversion_per_day(actions: DataFrame) -> DataFrame:
    """Distinct visitors, orderers and payers per day and the two conversion ratios.

    Users are first reduced to one row per (day, user) with order and payment
    flags, so each distinct count is a plain count of those rows.
    """
    per_user = actions.groupBy("date", "user_id").agg(
        F.max(F.col("order_category_ids").isNotNull()).alias("ordered"),
        F.max(F.col("pay_category_ids").isNotNull()).alias("paid"),
    )
    per_day = per_user.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_visitor_m_count"),
        F.count_if("ordered").alias("order_u_count"),
        F.count_if("paid").alias("payment_u_count"),
    )
    return per_day.select(
        F.try_to_date("date").alias("dt"),
        "total_visitor_m_count",
        "order_u_count",
        F.when(F.col("total_visitor_m_count") != 0, F.col("order_u_count") / F.col("total_visitor_m_count")).alias(
            "visitor2order_convert_ratio"
        ),
        "payment_u_count",
        F.when(F.col("order_u_count") != 0, F.col("payment_u_count") / F.col("order_u_count")).alias("order2payment_convert_ratio"),
    )


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, visitors, orderers and payers with their conversion ratios."""
    return conversion_per_day(read_table(spark, data_dir, "user_actions"))


def city_day_grid(actions: DataFrame, cities: DataFrame, start: str = "2026-03-01", end: str = "2026-03-31") -> DataFrame:
    """Actions per city and day on the full city-by-day grid, zero where nothing happened.

    The grid is generated per city row (a sequence of dates), not by a cross
    join; the action counts are aggregated before they meet it.
    """
    dates = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    grid = cities.select("city_id", "city_name", "area", F.explode(dates).alias("dt"))
    ranged = actions.where(F.col("date").between(start, end))
    counts = ranged.groupBy("city_id", F.try_to_date("date").alias("dt")).agg(F.count(F.lit(1)).alias("actions"))
    joined = grid.join(counts, ["city_id", "dt"], "left")
    return joined.select("city_id", "city_name", "area", "dt", F.coalesce("actions", F.lit(0)).cast("long").alias("actions"))


def city_day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per city and day over March 2026, zero-filled."""
    return city_day_grid(read_table(spark, data_dir, "user_actions"), read_table(spark, data_dir, "city_areas"))


def warehouse_kpi_load_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the dashboard's summary tables.

    Writes active users, retention rates and matrix, daily conversion, daily and quarterly
    sales and sales per province, one folder each under ``output_dir`` (default: a new
    folder on shared storage).
    The device activity is persisted because four tables read it.  Returns the
    active-user table.
    """
    output_dir = output_dir or fresh_folder(spark, "warehouse-kpis")
    activity = _activity(spark, data_dir).persist()
    try:
        actives = active_device_counts(activity)
        rates = retention(activity)
        tables = {
            "active_users": actives,
            "retention_rates": rates,
            "retention_matrix": retention_pivot(rates),
            "daily_conversion": daily_conversion(spark, data_dir),
            "gmv_daily": sales.gmv_daily(spark, data_dir),
            "gmv_quarterly": sales.gmv_quarterly(spark, data_dir),
            "gmv_by_province": sales.gmv_by_province(spark, data_dir),
        }
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{output_dir}/{name}")
    finally:
        activity.unpersist()
    return spark.read.parquet(f"{output_dir}/active_users")


# the same results in DuckDB SQL, used by the tests

_ACTIVITY = r"""
WITH t AS (SELECT CASE WHEN json_valid(x) THEN x END AS j
           FROM (SELECT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS x FROM tracking_log_lines)),
o AS (SELECT j FROM t WHERE json_type(j) = 'OBJECT'),
act AS (SELECT DISTINCT json_extract_string(j, '$.mid') AS mid,
               CAST(make_timestamp(CAST(json_extract_string(j, '$.t') AS BIGINT) * 1000) AS DATE) AS dt
        FROM o WHERE json_extract_string(j, '$.en') = 'start' AND json_extract_string(j, '$.mid') <> ''
          AND regexp_full_match(json_extract_string(j, '$.t'), '[0-9]{13}'))
"""

ACTIVE_USERS_SQL = _ACTIVITY + """
, spine AS (SELECT CAST(unnest(generate_series((SELECT min(dt) FROM act), (SELECT max(dt) FROM act), INTERVAL 1 DAY)) AS DATE) AS dt)
SELECT s.dt,
       (SELECT count(*) FROM act a WHERE a.dt = s.dt) AS day_count,
       (SELECT count(DISTINCT mid) FROM act a WHERE a.dt BETWEEN s.dt - CAST(isodow(s.dt) - 1 AS INTEGER) AND s.dt) AS wk_count,
       (SELECT count(DISTINCT mid) FROM act a WHERE a.dt BETWEEN CAST(date_trunc('month', s.dt) AS DATE) AND s.dt) AS mn_count,
       CASE WHEN isodow(s.dt) = 7 THEN 'Y' ELSE 'N' END AS is_weekend,
       CASE WHEN last_day(s.dt) = s.dt THEN 'Y' ELSE 'N' END AS is_monthend
FROM spine s
"""

ACTIVE_USER_SERIES_SQL = f"""
WITH au AS ({ACTIVE_USERS_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY dt DESC) AS rn FROM au)
SELECT 'day' AS grain, dt, day_count AS active FROM r WHERE dt >= (SELECT max(dt) FROM au) - 9
UNION ALL SELECT 'week', dt, wk_count FROM r WHERE rn <= 63 AND (rn = 1 OR is_weekend = 'Y')
UNION ALL SELECT 'month', dt, mn_count FROM r WHERE rn <= 270 AND (rn = 1 OR is_monthend = 'Y')
"""

RETENTION_RATES_SQL = _ACTIVITY + """
, f AS (SELECT mid, min(dt) AS create_date FROM act GROUP BY mid),
c AS (SELECT create_date, count(*) AS new_mid_count FROM f GROUP BY 1),
g AS (SELECT create_date, new_mid_count, k FROM c, range(1, 7) r(k)
      WHERE create_date + CAST(k AS INTEGER) <= (SELECT max(dt) FROM act)),
b AS (SELECT f.create_date, date_diff('day', f.create_date, a.dt) AS k, count(*) AS n
      FROM act a JOIN f USING (mid) GROUP BY ALL)
SELECT g.create_date + CAST(g.k AS INTEGER) AS stat_date, g.create_date, CAST(g.k AS INTEGER) AS retention_day, g.new_mid_count,
       coalesce(b.n, 0) AS retention_count, coalesce(b.n, 0) / g.new_mid_count AS retention_ratio
FROM g LEFT JOIN b ON b.create_date = g.create_date AND b.k = g.k
"""

RETENTION_MATRIX_SQL = f"""
WITH r AS ({RETENTION_RATES_SQL})
SELECT create_date, max(new_mid_count) FILTER (WHERE retention_day = 1) AS new_mid_count,
""" + ",\n".join(
    f"coalesce(max(retention_ratio) FILTER (WHERE retention_day = {k}), 0.0) AS d{k}" for k in range(1, 7)
) + """
FROM r GROUP BY create_date HAVING count(*) FILTER (WHERE retention_day = 1) > 0
"""

DAILY_CONVERSION_SQL = """
WITH u AS (SELECT date, user_id, bool_or(order_category_ids IS NOT NULL) AS o, bool_or(pay_category_ids IS NOT NULL) AS p
           FROM user_actions GROUP BY ALL),
d AS (SELECT date, count(*) AS v, count(*) FILTER (WHERE o) AS oc, count(*) FILTER (WHERE p) AS pc FROM u GROUP BY date)
SELECT CAST(date AS DATE) AS dt, v AS total_visitor_m_count, oc AS order_u_count,
       CASE WHEN v = 0 THEN NULL ELSE oc / v END AS visitor2order_convert_ratio,
       pc AS payment_u_count, CASE WHEN oc = 0 THEN NULL ELSE pc / oc END AS order2payment_convert_ratio
FROM d
"""

CITY_DAY_SPINE_SQL = """
WITH g AS (SELECT c.city_id, c.city_name, c.area, CAST(d AS DATE) AS dt FROM city_areas c,
           unnest(generate_series(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY)) u(d)),
n AS (SELECT city_id, CAST(date AS DATE) AS dt, count(*) AS actions FROM user_actions GROUP BY ALL)
SELECT g.city_id, g.city_name, g.area, g.dt, coalesce(n.actions, 0) AS actions FROM g LEFT JOIN n USING (city_id, dt)
"""
