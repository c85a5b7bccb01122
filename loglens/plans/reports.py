"""Event-time reports over viewing-report messages.

Window reports group by ``window``/``session_window`` of the parsed ``dt``.  The
late-record split follows record order: a record is late when its 3-second
window ended at or before the largest ``dt`` seen in earlier records minus the
10-second disorder allowance.  That running maximum over the whole stream is a
blocked scan (one block per arrival second), so no task sees more than the largest
``dt`` of each second and the records of a few seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.exprs import json_string, report_ts
from loglens.operators.scan import Scan, prefix_scan
from loglens.sources.tables import read_table
from loglens.sources.topics import arrival_block, arrival_order, with_json

DISORDER_SECONDS = 10
REPORT_WINDOW = "3 seconds"


def parse_reports(records: DataFrame) -> DataFrame:
    """Report messages with their parsed fields; ``ts`` is null when ``dt`` does not parse."""
    j = with_json(records)
    doc = F.col("doc")

    def field(path: str) -> Column:
        return F.when(F.col("is_obj"), json_string(doc, path))

    return j.select(
        "arrival_ts",
        "topic_partition",
        "msg_offset",
        "msg_value",
        "is_obj",
        report_ts(field("$.dt")).alias("ts"),
        field("$.type").alias("type"),
        field("$.area").alias("area"),
        field("$.username").alias("username"),
    )


def parsable_reports(records: DataFrame) -> DataFrame:
    return parse_reports(records).where(F.col("is_obj") & F.col("ts").isNotNull())


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsable_reports(read_table(spark, data_dir, "report_records"))


def windowed_counts(reports: DataFrame, size: str, slide: str | None = None, keys: tuple[str, ...] = ("type",)) -> DataFrame:
    w = F.window("ts", size, slide) if slide else F.window("ts", size)
    agg = reports.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("count"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "count")


def report_tumbling_counts(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Records per type in tumbling event-time windows."""
    return windowed_counts(_reports(spark, data_dir), size)


def report_sliding_counts(spark: SparkSession, data_dir: str, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Records per type in sliding event-time windows."""
    return windowed_counts(_reports(spark, data_dir), size, slide)


def report_unkeyed_totals(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Records per event-time window over all keys."""
    return windowed_counts(_reports(spark, data_dir), size, keys=())


def session_counts(reports: DataFrame, gap_seconds: int = 5) -> DataFrame:
    """Per viewer, sessions closing after ``gap_seconds`` of event-time silence.

    Gaps and islands on the blocked scan, so a very active viewer is split over
    many tasks: each record's previous time (in ``dt`` order) marks a break when
    the gap exceeds the limit, and a running count of breaks numbers the
    sessions.  Records exactly ``gap_seconds`` apart stay in one session.
    """
    order = [F.col("ts"), *arrival_order()]
    block = F.date_trunc("hour", F.col("ts"))
    base = reports.select("username", "ts", *[c for c in ("arrival_ts", "topic_partition", "msg_offset")])
    first = prefix_scan(base, ["username"], order, block, [Scan("__prev", "lag", F.col("ts"))])
    gap = F.unix_micros("ts") - F.unix_micros("__prev") > F.lit(gap_seconds * 1_000_000)
    flagged = first.withColumn("__break", F.coalesce(gap, F.lit(True)).cast("long"))
    numbered = prefix_scan(flagged, ["username"], order, block, [Scan("__session", "sum", F.col("__break"))])
    agg = numbered.groupBy("username", "__session").agg(
        F.min("ts").alias("window_start"), F.max("ts").alias("__last"), F.count(F.lit(1)).alias("count")
    )
    end = F.col("__last") + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    return agg.select("username", "window_start", end.alias("window_end"), "count")


def report_session_windows(spark: SparkSession, data_dir: str, gap_seconds: int = 5) -> DataFrame:
    """Session windows of viewing records per viewer."""
    return session_counts(_reports(spark, data_dir), gap_seconds)


def window_lists(reports: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Per area and window, every viewer seen (repeats kept, ascending, nulls first) and the count."""
    agg = reports.groupBy(F.window("ts", size).alias("w"), "area").agg(
        F.count_if(F.col("username").isNull()).alias("__nulls"),
        F.sort_array(F.collect_list("username")).alias("__names"),
        F.count(F.lit(1)).alias("count"),
    )
    nulls = F.array_repeat(F.lit(None).cast("string"), F.col("__nulls").cast("int"))
    return agg.select(F.col("w.start").alias("window_start"), "area", F.concat(nulls, "__names").alias("usernames"), "count")


def report_window_lists(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Hand each window's records to a function: the viewers seen and the record count."""
    return window_lists(_reports(spark, data_dir), size)


def classify_lateness(reports: DataFrame, window: str = REPORT_WINDOW, delay_seconds: int = DISORDER_SECONDS) -> DataFrame:
    """Add ``window_end``, ``watermark`` and ``late`` to parsable records in arrival order.

    The watermark before a record is the largest ``ts`` among earlier records
    minus the allowance; a record is late when its window ended at or before it.
    """
    scanned = prefix_scan(
        reports,
        keys=[],
        order=arrival_order(),
        block=arrival_block("second"),
        scans=[Scan("__max_before", "max", F.col("ts"), inclusive=False)],
    )
    watermark = F.col("__max_before") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return (
        scanned.withColumn("window_end", F.window("ts", window).end)
        .withColumn("watermark", watermark)
        .withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))
        .drop("__max_before")
    )


def event_time_counts(classified: DataFrame) -> DataFrame:
    on_time = classified.where(~F.col("late"))
    return on_time.groupBy("window_end", "type", "area").agg(F.count(F.lit(1)).alias("count"))


def event_time_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per 3-second window end, type and area over records that are not late."""
    return event_time_counts(classify_lateness(_reports(spark, data_dir)))


def late_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that arrived after their window had closed (the second output)."""
    late = classify_lateness(_reports(spark, data_dir)).where(F.col("late"))
    return late.select("topic_partition", "msg_offset", F.col("ts").alias("dt"), "type", "area", "window_end", "watermark")


def late_report_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: parsable records, late records and the late share,
    a measure of how far the sources lag behind event time."""
    classified = classify_lateness(_reports(spark, data_dir))
    per_hour = classified.groupBy(F.date_trunc("hour", "arrival_ts").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("late").alias("late_records")
    )
    return per_hour.withColumn("late_share", F.col("late_records") / F.col("records"))


def running_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total records per type over the whole stream (every parsable JSON object counts)."""
    parsed = parse_reports(read_table(spark, data_dir, "report_records")).where(F.col("is_obj"))
    return parsed.groupBy("type").agg(F.count(F.lit(1)).alias("total"))


SEED_BEFORE = "2026-03-02 00:00:00"  # UTC
TTL_SECONDS = 10


def seeded_totals(reports: DataFrame, seed_before: str = SEED_BEFORE, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Per-viewer running counts that start from a seed and restart after ``ttl_seconds`` idle.

    Seeds count records before ``seed_before``; the rest form the stream.  Two
    blocked scans find, for each record, the previous record's time (to detect
    expiry), its row number, and the row where the current unexpired run began.
    """
    cutoff = F.to_timestamp(F.lit(seed_before))
    seeds = reports.where(F.col("ts") < cutoff).groupBy("username").agg(F.count(F.lit(1)).alias("seed"))
    stream = reports.where(F.col("ts") >= cutoff).select("arrival_ts", "topic_partition", "msg_offset", "username", "ts")
    order = arrival_order()
    block = arrival_block("hour")
    first = prefix_scan(stream, ["username"], order, block, [Scan("prev_ts", "lag", F.col("ts")), Scan("row_no", "count")])
    expired = F.coalesce(
        F.unix_micros("ts") - F.unix_micros("prev_ts") > F.lit(ttl_seconds * 1_000_000), F.lit(False)
    )
    flagged = first.withColumn("expired", expired)
    second = prefix_scan(
        flagged,
        ["username"],
        order,
        block,
        [
            Scan("restarts", "sum", F.col("expired").cast("long")),
            Scan("run_start", "max", F.when(F.col("expired"), F.col("row_no"))),
        ],
    )
    seeds = seeds.withColumnRenamed("username", "__seed_user")
    with_seed = second.join(seeds, second["username"].eqNullSafe(seeds["__seed_user"]), "left")
    total = F.when(
        F.col("restarts") == 0, F.coalesce(F.col("seed"), F.lit(0)) + F.col("row_no")
    ).otherwise(F.col("row_no") - F.col("run_start") + 1)
    return with_seed.select("topic_partition", "msg_offset", "username", total.cast("long").alias("total"))


def seeded_totals_with_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-viewer running counts from a seed table, restarting after 10 idle seconds."""
    return seeded_totals(_reports(spark, data_dir))


def buffered_groups(records: DataFrame, n: int = 2, block_size: int = 100_000) -> DataFrame:
    """Per topic partition, messages in offset order emitted in complete groups of ``n``."""
    numbered = prefix_scan(
        records.select("topic_partition", "msg_offset", "arrival_ts", "msg_value"),
        keys=["topic_partition"],
        order=[F.col("msg_offset"), F.col("arrival_ts")],
        block=(F.col("msg_offset") / F.lit(block_size)).cast("long"),
        scans=[Scan("row_no", "count")],
    )
    grouped = numbered.groupBy("topic_partition", ((F.col("row_no") - 1) / F.lit(n)).cast("long").alias("group_no")).agg(
        F.array_sort(F.collect_list(F.struct("msg_offset", "arrival_ts", "msg_value"))).alias("__m"),
        F.count(F.lit(1)).alias("__n"),
    )
    return grouped.where(F.col("__n") == n).select(
        "topic_partition",
        "group_no",
        F.col("__m")[0]["msg_offset"].alias("first_offset"),
        F.element_at("__m", -1)["msg_offset"].alias("last_offset"),
        F.transform("__m", lambda m: m["msg_value"]).alias("values"),
    )


def buffered_batches(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Each topic partition's messages in complete groups of ``n``."""
    return buffered_groups(read_table(spark, data_dir, "report_records"), n)


# the same results in DuckDB SQL, used by the tests

_REPORTS = """
WITH r0 AS (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS j FROM report_records),
r1 AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj FROM r0),
r AS (SELECT arrival_ts, topic_partition, msg_offset, is_obj,
             CASE WHEN is_obj AND regexp_full_match(json_extract_string(j, '$.dt'), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                  THEN try_strptime(json_extract_string(j, '$.dt'), '%Y-%m-%d %H:%M:%S') END AS ts,
             CASE WHEN is_obj THEN json_extract_string(j, '$.type') END AS type,
             CASE WHEN is_obj THEN json_extract_string(j, '$.area') END AS area,
             CASE WHEN is_obj THEN json_extract_string(j, '$.username') END AS username
      FROM r1),
p AS (SELECT * FROM r WHERE ts IS NOT NULL)
"""

REPORT_TUMBLING_COUNTS_SQL = _REPORTS + """
SELECT time_bucket(INTERVAL 5 SECOND, ts) AS window_start, time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS window_end,
       type, count(*) AS count FROM p GROUP BY ALL
"""

REPORT_SLIDING_COUNTS_SQL = _REPORTS + """
, w AS (SELECT time_bucket(INTERVAL 5 SECOND, ts) - INTERVAL 5 SECOND * k AS window_start, type
        FROM p, (VALUES (0), (1)) v(k))
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, type, count(*) AS count FROM w GROUP BY ALL
"""

REPORT_UNKEYED_TOTALS_SQL = _REPORTS + """
SELECT time_bucket(INTERVAL 5 SECOND, ts) AS window_start, time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS window_end,
       count(*) AS count FROM p GROUP BY ALL
"""

REPORT_SESSION_WINDOWS_SQL = _REPORTS + """
, g AS (SELECT username, ts, CASE WHEN ts - lag(ts) OVER w > INTERVAL 5 SECOND THEN 1 ELSE 0 END AS brk
        FROM p WINDOW w AS (PARTITION BY username ORDER BY ts)),
s AS (SELECT username, ts, sum(brk) OVER (PARTITION BY username ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT username, min(ts) AS window_start, max(ts) + INTERVAL 5 SECOND AS window_end, count(*) AS count
FROM s GROUP BY username, sid
"""

REPORT_WINDOW_LISTS_SQL = _REPORTS + """
SELECT time_bucket(INTERVAL 5 SECOND, ts) AS window_start, area,
       list(username ORDER BY username ASC NULLS FIRST) AS usernames, count(*) AS count
FROM p GROUP BY ALL
"""

_LATE = _REPORTS + """
, m AS (SELECT *, max(ts) OVER (ORDER BY arrival_ts, topic_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 10 SECOND AS watermark,
               time_bucket(INTERVAL 3 SECOND, ts) + INTERVAL 3 SECOND AS window_end FROM p),
c AS (SELECT *, coalesce(window_end <= watermark, false) AS late FROM m)
"""

EVENT_TIME_REPORT_SQL = _LATE + "SELECT window_end, type, area, count(*) AS count FROM c WHERE NOT late GROUP BY ALL"

LATE_REPORT_RATE_SQL = _LATE + """
SELECT date_trunc('hour', arrival_ts) AS arrival_hour, count(*) AS records, count(*) FILTER (WHERE late) AS late_records,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM c GROUP BY 1
"""

LATE_REPORT_RECORDS_SQL = _LATE + """
SELECT topic_partition, msg_offset, ts AS dt, type, area, window_end, watermark FROM c WHERE late
"""

RUNNING_REPORT_TOTALS_SQL = _REPORTS + "SELECT type, count(*) AS total FROM r WHERE is_obj GROUP BY type"

SEEDED_TOTALS_WITH_TTL_SQL = _REPORTS + """
, seeds AS (SELECT username, count(*) AS seed FROM p WHERE ts < TIMESTAMP '2026-03-02' GROUP BY username),
s AS (SELECT *, row_number() OVER w AS row_no, lag(ts) OVER w AS prev_ts FROM p WHERE ts >= TIMESTAMP '2026-03-02'
      WINDOW w AS (PARTITION BY username ORDER BY arrival_ts, topic_partition, msg_offset)),
f AS (SELECT *, coalesce(ts - prev_ts > INTERVAL 10 SECOND, false) AS expired FROM s),
g AS (SELECT *, sum(CAST(expired AS INTEGER)) OVER w AS restarts, max(CASE WHEN expired THEN row_no END) OVER w AS run_start
      FROM f WINDOW w AS (PARTITION BY username ORDER BY arrival_ts, topic_partition, msg_offset ROWS UNBOUNDED PRECEDING))
SELECT topic_partition, msg_offset, g.username,
       CAST(CASE WHEN restarts = 0 THEN coalesce(seeds.seed, 0) + row_no ELSE row_no - run_start + 1 END AS BIGINT) AS total
FROM g LEFT JOIN seeds ON g.username IS NOT DISTINCT FROM seeds.username
"""

BUFFERED_BATCHES_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY topic_partition ORDER BY msg_offset, arrival_ts) - 1 AS r FROM report_records),
g AS (SELECT topic_partition, r // 2 AS group_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
             list(msg_value ORDER BY msg_offset, arrival_ts) AS "values", count(*) AS c
      FROM n GROUP BY ALL)
SELECT topic_partition, CAST(group_no AS BIGINT) AS group_no, first_offset, last_offset, "values" FROM g WHERE c = 2
"""
