"""Calendar helpers applied as table jobs.

Each function adds columns to a table with built-in date and time expressions:
period starts in epoch milliseconds, report bucket keys, year-week labels,
multi-format parsing, calendar offsets and durations.  Time texts are read in a
zone ``tz`` (UTC by default), never in the machine's zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.exprs import ACTION_TIME_FORMAT, action_ts, json_doc
from loglens.sources.tables import read_table

UTC = "UTC"


def _local_wall(text: Column, fmt: str = ACTION_TIME_FORMAT) -> Column:
    """The wall-clock time written in ``text`` (parsed in the UTC session zone)."""
    return F.try_to_timestamp(text, F.lit(fmt))


def _instant_ms(local_midnight: Column, tz: str) -> Column:
    """Epoch milliseconds of a wall-clock time understood in zone ``tz``."""
    instant = local_midnight if tz == UTC else F.to_utc_timestamp(local_midnight, tz)
    return F.unix_millis(instant)


def period_start_columns(text: Column, offset: int = 0, tz: str = UTC) -> dict[str, Column]:
    """Starts of the day, Sunday-based week and month of a time text, moved by ``offset`` periods."""
    d = F.to_date(_local_wall(text))
    day = F.date_add(d, offset)
    week = F.date_add(d, F.lit(1) - F.dayofweek(d) + F.lit(7 * offset))
    month = F.add_months(F.trunc(d, "MM"), offset)
    return {
        "day_start_ms": _instant_ms(F.to_timestamp(day), tz),
        "week_start_ms": _instant_ms(F.to_timestamp(week), tz),
        "month_start_ms": _instant_ms(F.to_timestamp(month), tz),
    }


def _distinct_action_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_actions").select("action_time").distinct()


def period_starts(spark: SparkSession, data_dir: str, offset: int = 0, tz: str = UTC) -> DataFrame:
    """Period starts for each distinct action time."""
    times = _distinct_action_times(spark, data_dir)
    cols = period_start_columns(F.col("action_time"), offset, tz)
    return times.select("action_time", *[c.alias(n) for n, c in cols.items()])


def time_key_columns(text: Column) -> dict[str, Column]:
    """Month, day, hour and minute keys of a time text, its hour and minute, and its Monday."""
    t = _local_wall(text)
    d = F.to_date(t)
    return {
        "month_key": F.date_format(t, "yyyyMM"),
        "day_key": F.date_format(t, "yyyyMMdd"),
        "hour_key": F.date_format(t, "yyyy-MM-dd_HH"),
        "minute_key": F.date_format(t, "yyyyMMddHHmm"),
        "hour": F.hour(t),
        "minute": F.minute(t),
        "week_start": F.date_format(F.date_sub(d, F.weekday(d)), "yyyy-MM-dd"),
    }


def time_keys(spark: SparkSession, data_dir: str, tz: str = UTC) -> DataFrame:
    """Report bucket keys for each distinct action time.

    The text is read in ``tz`` and the keys are formatted in the same zone, so the
    keys are the wall-clock parts of the text whatever the zone.
    """
    times = _distinct_action_times(spark, data_dir)
    cols = time_key_columns(F.col("action_time"))
    return times.select("action_time", *[c.alias(n) for n, c in cols.items()])


def week_key_columns(date_text: Column) -> dict[str, Column]:
    """Year-week labels: Monday-start weeks numbered by the week's Sunday (not ISO)."""
    d = F.to_date(F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")))
    sunday = F.date_add(d, F.lit(6) - F.weekday(d))
    week = ((F.dayofyear(sunday) - 1) / 7).cast("int") + 1
    year = F.year(sunday).cast("string")
    return {
        "year_week": F.concat(year, F.lit("-"), F.lpad(week.cast("string"), 2, "0")),
        "year_week_unpadded": F.concat(year, F.lit("-"), week.cast("string")),
    }


def week_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-week labels for each distinct load date."""
    dates = read_table(spark, data_dir, "user_actions").select("date").distinct()
    cols = week_key_columns(F.col("date"))
    return dates.select("date", *[c.alias(n) for n, c in cols.items()])


# Accepted time formats, tried in this order.
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm:ss", "yyyyMMddHHmmss")


def parse_any(text: Column, formats: Sequence[str] = TIME_FORMATS) -> Column:
    """The text read by the first format accepting all of it, else null."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats])


def timestamp_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the report records' ``dt`` text with the accepted formats."""
    records = read_table(spark, data_dir, "report_records")
    doc = json_doc("msg_value")
    is_obj = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    dt_text = F.when(is_obj, F.try_variant_get(doc, "$.dt", "string"))
    return records.select("topic_partition", "msg_offset", dt_text.alias("dt_text")).withColumn(
        "ts", parse_any(F.col("dt_text"))
    )


def calendar_offset_columns(text: Column) -> dict[str, Column]:
    t = _local_wall(text)
    d = F.to_date(t)
    day_first = F.date_trunc("day", t)
    return {
        "plus_hour": t + F.expr("INTERVAL 1 HOUR"),
        "day_first": day_first,
        "day_last": day_first + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MILLISECOND"),
        "days_in_month": F.dayofmonth(F.last_day(d)),
        "next_week_start": F.to_timestamp(F.date_add(d, F.lit(7) - F.weekday(d))),
        "next_month_start": F.to_timestamp(F.add_months(F.trunc(d, "MM"), 1)),
        "next_year_start": F.to_timestamp(F.make_date(F.year(d) + 1, F.lit(1), F.lit(1))),
    }


def calendar_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar offsets for each distinct action time."""
    times = _distinct_action_times(spark, data_dir)
    cols = calendar_offset_columns(F.col("action_time"))
    return times.select("action_time", *[c.alias(n) for n, c in cols.items()])


def duration_columns(first: Column, last: Column) -> dict[str, Column]:
    """Whole seconds and days, rounded-up minutes and inclusive calendar days between two times."""
    seconds = F.unix_seconds(last) - F.unix_seconds(first)
    return {
        "seconds": seconds,
        "days": F.floor(seconds / 86400).cast("long"),
        "minutes_up": F.ceil(seconds / 60).cast("long"),
        "calendar_days": F.datediff(F.to_date(last), F.to_date(first)) + 1,
        "same_day": F.to_date(last) == F.to_date(first),
    }


def action_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the span from first to last action in several units."""
    actions = read_table(spark, data_dir, "user_actions")
    ts = action_ts("action_time")
    spans = actions.groupBy("session_id").agg(F.min(ts).alias("first_time"), F.max(ts).alias("last_time"))
    cols = duration_columns(F.col("first_time"), F.col("last_time"))
    return spans.select("session_id", "first_time", "last_time", *[c.alias(n) for n, c in cols.items()])


# the same results in DuckDB SQL, used by the tests

_TIMES = "WITH t AS (SELECT DISTINCT action_time, strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM user_actions)"

PERIOD_STARTS_SQL = _TIMES + """
SELECT action_time,
       epoch_ms(CAST(CAST(ts AS DATE) AS TIMESTAMP)) AS day_start_ms,
       epoch_ms(CAST(CAST(ts AS DATE) - CAST(dayofweek(ts) AS INTEGER) AS TIMESTAMP)) AS week_start_ms,
       epoch_ms(CAST(date_trunc('month', ts) AS TIMESTAMP)) AS month_start_ms
FROM t
"""

TIME_KEYS_SQL = _TIMES + """
SELECT action_time, strftime(ts, '%Y%m') AS month_key, strftime(ts, '%Y%m%d') AS day_key,
       strftime(ts, '%Y-%m-%d_%H') AS hour_key, strftime(ts, '%Y%m%d%H%M') AS minute_key,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
       strftime(CAST(ts AS DATE) - CAST(isodow(ts) - 1 AS INTEGER), '%Y-%m-%d') AS week_start
FROM t
"""

WEEK_KEYS_SQL = """
WITH d AS (SELECT DISTINCT date, CAST(date AS DATE) AS dd FROM user_actions),
s AS (SELECT date, dd + CAST(7 - isodow(dd) AS INTEGER) AS sun FROM d)
SELECT date, CAST(year(sun) AS VARCHAR) || '-' || lpad(CAST((dayofyear(sun) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS year_week,
       CAST(year(sun) AS VARCHAR) || '-' || CAST((dayofyear(sun) - 1) // 7 + 1 AS VARCHAR) AS year_week_unpadded
FROM s
"""

CALENDAR_OFFSETS_SQL = _TIMES + """
SELECT action_time, ts + INTERVAL 1 HOUR AS plus_hour, date_trunc('day', ts) AS day_first,
       date_trunc('day', ts) + INTERVAL 1 DAY - INTERVAL 1 MILLISECOND AS day_last,
       CAST(day(last_day(ts)) AS INTEGER) AS days_in_month,
       CAST(CAST(ts AS DATE) + CAST(8 - isodow(ts) AS INTEGER) AS TIMESTAMP) AS next_week_start,
       CAST(date_trunc('month', ts) + INTERVAL 1 MONTH AS TIMESTAMP) AS next_month_start,
       CAST(make_date(year(ts) + 1, 1, 1) AS TIMESTAMP) AS next_year_start
FROM t
"""

ACTION_DURATIONS_SQL = """
WITH a AS (SELECT session_id, strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM user_actions),
s AS (SELECT session_id, min(ts) AS first_time, max(ts) AS last_time FROM a GROUP BY 1)
SELECT session_id, first_time, last_time, CAST(epoch(last_time) - epoch(first_time) AS BIGINT) AS seconds,
       CAST((epoch(last_time) - epoch(first_time)) // 86400 AS BIGINT) AS days,
       CAST(ceil((epoch(last_time) - epoch(first_time)) / 60) AS BIGINT) AS minutes_up,
       CAST(date_diff('day', CAST(first_time AS DATE), CAST(last_time AS DATE)) + 1 AS INTEGER) AS calendar_days,
       CAST(first_time AS DATE) = CAST(last_time AS DATE) AS same_day
FROM s
"""

TIMESTAMP_NORMALIZE_SQL = """
WITH r AS (SELECT topic_partition, msg_offset,
                  CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
                       THEN json_extract_string(msg_value, '$.dt') END AS dt_text
           FROM report_records)
SELECT topic_partition, msg_offset, dt_text,
       coalesce(CASE WHEN regexp_full_match(dt_text, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') THEN try_strptime(dt_text, '%Y-%m-%d %H:%M:%S') END,
                CASE WHEN regexp_full_match(dt_text, '\\d{4}/\\d{2}/\\d{2} \\d{2}:\\d{2}:\\d{2}') THEN try_strptime(dt_text, '%Y/%m/%d %H:%M:%S') END,
                CASE WHEN regexp_full_match(dt_text, '\\d{14}') THEN try_strptime(dt_text, '%Y%m%d%H%M%S') END) AS ts
FROM r
"""
