"""Web access logs and mobile traffic logs.

Fields are positional: access lines split on single spaces, traffic lines on
tabs, with the JVM's rule that trailing empty fields disappear.  Counting kept
and dropped lines rides along the pass that writes the kept ones
(``DataFrame.observe``), so no second scan is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglens.functions.exprs import INTEGER_PATTERN, line_tokens, plain_split
from loglens.operators.ranking import ranked_top_n
from loglens.sources.files import fresh_folder
from loglens.sources.tables import read_table


def _field(tokens: Column, i: int) -> Column:
    return F.get(tokens, i)


def with_line_counters(lines: DataFrame, kept: Column, counters: Observation | None) -> DataFrame:
    """Count ``kept`` and ``dropped`` lines during the next pass over ``lines``."""
    if counters is None:
        return lines
    return lines.observe(counters, F.count_if(kept).alias("kept"), F.count_if(~kept).alias("dropped"))


def field_count_filter(lines: DataFrame, min_fields: int = 12, counters: Observation | None = None) -> DataFrame:
    """Lines with at least ``min_fields`` space-separated fields."""
    tokens = line_tokens(F.col("line"), " ")
    kept = F.coalesce(F.size(tokens) >= min_fields, F.lit(False))
    return with_line_counters(lines, kept, counters).where(kept).select("file_name", "line_no", "line")


def access_log_field_filter(spark: SparkSession, data_dir: str, counters: Observation | None = None) -> DataFrame:
    """Access-log lines with more than eleven fields.

    ``counters`` holds the kept and dropped lines once the result has been read or written.
    """
    return field_count_filter(read_table(spark, data_dir, "access_log_lines"), counters=counters)


def clean_access_log(lines: DataFrame, counters: Observation | None = None) -> DataFrame:
    """Keep well-formed requests with a status below 400, cut to the analysts' fields.

    A non-integer status drops the line instead of failing the task.
    """
    tokens = line_tokens(F.col("line"), " ")
    status_text = _field(tokens, 8)
    status = F.when(status_text.rlike(INTEGER_PATTERN), status_text.try_cast("int"))
    kept = F.coalesce((F.size(tokens) >= 12) & status.isNotNull() & (status < 400), F.lit(False))
    observed = with_line_counters(lines.withColumn("__t", tokens), kept, counters)
    t = F.col("__t")
    agent = F.when(F.size(t) >= 13, F.concat(_field(t, 11), F.lit(" "), _field(t, 12))).otherwise(_field(t, 11))
    return observed.where(kept).select(
        "file_name",
        "line_no",
        _field(t, 0).alias("remote_addr"),
        _field(t, 1).alias("remote_user"),
        F.substring(_field(t, 3), 2, 1 << 30).alias("time_local"),
        _field(t, 6).alias("request"),
        F.when(_field(t, 8).rlike(INTEGER_PATTERN), _field(t, 8).try_cast("int")).alias("status"),
        _field(t, 9).alias("body_bytes_sent"),
        _field(t, 10).alias("http_referer"),
        agent.alias("http_user_agent"),
    )


CLEAN_FIELDS = ["remote_addr", "remote_user", "time_local", "request", "status", "body_bytes_sent", "http_referer", "http_user_agent"]


def access_log_clean_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, counters: Observation | None = None
) -> DataFrame:
    """Clean the access logs and write kept rows as tab-joined text lines.

    They go to ``output_dir`` (default: a new folder on shared storage).  ``counters``, if
    given, holds the ``kept`` and ``dropped`` lines of that same pass afterwards.
    """
    lines = read_table(spark, data_dir, "access_log_lines")
    text = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in CLEAN_FIELDS])
    written = clean_access_log(lines, counters).select(text.alias("value"))
    written.write.mode("overwrite").text(output_dir or fresh_folder(spark, "clean-access-log"))
    return clean_access_log(lines)


def page_views_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views (all lines) and distinct first fields (visitor addresses)."""
    lines = read_table(spark, data_dir, "access_log_lines")
    first = F.substring_index(F.col("line"), " ", 1)
    return lines.agg(F.count(F.lit(1)).alias("pv"), F.count_distinct(first).alias("uv"))


def top_referrers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent referrer fields among lines with more than ten fields."""
    lines = read_table(spark, data_dir, "access_log_lines")
    tokens = line_tokens(F.col("line"), " ")
    refs = lines.where(F.size(tokens) > 10).select(_field(tokens, 10).alias("referrer"))
    counts = refs.groupBy("referrer").agg(F.count(F.lit(1)).alias("count"))
    return ranked_top_n(counts, [F.col("count").desc(), F.col("referrer").asc()], n).withColumn("rank", F.col("rank").cast("int"))


def route_by_marker(lines: DataFrame, marker: str = "probe-bot") -> DataFrame:
    """Distinct lines, each labelled ``marked`` when it contains the marker, else ``other``."""
    distinct = lines.select("line").distinct()
    return distinct.select("line", F.when(F.col("line").contains(marker), "marked").otherwise("other").alias("route"))


def route_lines_by_marker(spark: SparkSession, data_dir: str, marker: str = "probe-bot", output_dir: str | None = None) -> DataFrame:
    """Route distinct access-log lines into two outputs; one folder per route when written."""
    routed = route_by_marker(read_table(spark, data_dir, "access_log_lines"), marker)
    output_dir = output_dir or fresh_folder(spark, "routed-lines")
    routed.write.mode("overwrite").partitionBy("route").text(output_dir)
    return routed


# ---------------------------------------------------------------------------
# mobile traffic


def parse_flow_lines(lines: DataFrame) -> DataFrame:
    """(phone, up, down) per valid traffic line.

    Trailing tabs go first; the byte counts are the third and second fields from
    the end, so lines with or without the host field both parse.
    """
    fields = plain_split(F.regexp_replace(F.col("line"), "\t+$", ""), "\t")
    up_text = F.try_element_at(fields, F.lit(-3))
    down_text = F.try_element_at(fields, F.lit(-2))
    up = F.when(up_text.rlike(INTEGER_PATTERN), up_text.try_cast("bigint"))
    down = F.when(down_text.rlike(INTEGER_PATTERN), down_text.try_cast("bigint"))
    parsed = lines.select(F.get(fields, 1).alias("phone"), up.alias("up"), down.alias("down"), F.size(fields).alias("__n"))
    return parsed.where((F.col("__n") >= 4) & F.col("up").isNotNull() & F.col("down").isNotNull()).drop("__n")


def prefix_bucket(phone: Column) -> Column:
    """Bucket by phone prefix: 136-139 go to 0-3, everything else to 4."""
    prefix = F.substring(phone, 1, 3)
    return (
        F.when(prefix == "136", 0).when(prefix == "137", 1).when(prefix == "138", 2).when(prefix == "139", 3).otherwise(4)
    ).cast("int")


def traffic_totals(lines: DataFrame) -> DataFrame:
    flows = parse_flow_lines(lines)
    totals = flows.groupBy("phone").agg(F.sum("up").alias("up_flow"), F.sum("down").alias("down_flow"))
    return totals.select(
        "phone",
        "up_flow",
        "down_flow",
        (F.col("up_flow") + F.col("down_flow")).alias("sum_flow"),
        prefix_bucket(F.col("phone")).alias("bucket"),
    )


def write_buckets_sorted(totals: DataFrame, path: str) -> None:
    """One folder per bucket, rows ordered by total descending within the bucket.

    Rows are range-partitioned on (bucket, total descending), so a large bucket is
    spread over many writer tasks, each holding one contiguous range of totals.
    Part files of a bucket, read in name order, give the bucket in total order;
    equal totals all stay.
    """
    order = [F.col("bucket"), F.col("sum_flow").desc(), F.col("phone")]
    (
        totals.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .partitionBy("bucket")
        .parquet(path)
    )


def traffic_totals_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Total bytes per phone, split into prefix buckets and sorted within each.

    The buckets are written under ``output_dir`` (default: a new folder on shared storage).
    """
    totals = traffic_totals(read_table(spark, data_dir, "flow_log_lines"))
    output_dir = output_dir or fresh_folder(spark, "traffic-buckets")
    write_buckets_sorted(totals, output_dir)
    return spark.read.schema(totals.schema).parquet(output_dir).select(totals.columns)


def java_prefix_hash(text: Column, length: int = 3) -> Column:
    """The JVM string hash of the first ``length`` characters (31-based polynomial)."""
    h = F.lit(0).cast("bigint")
    n = F.length(text)
    for i in range(length):
        c = F.ascii(F.substring(text, i + 1, 1)).cast("bigint")
        h = F.when(n > i, h * 31 + c).otherwise(h)
    return h


def priority_buckets(keys: DataFrame, key: str, n: int = 5, reserved: list[str] | None = None) -> DataFrame:
    """Reserved keys go to bucket ``n-1``; the rest by prefix hash modulo ``n-1``."""
    reserved = list(reserved or [])
    hashed = F.pmod(java_prefix_hash(F.col(key)), F.lit(n - 1))
    bucket = F.when(F.col(key).isin(reserved), F.lit(n - 1)).otherwise(hashed) if reserved else hashed
    return keys.select(key, bucket.cast("int").alias("bucket"))


def priority_key_routing(spark: SparkSession, data_dir: str, n: int = 5, reserved: list[str] | None = None) -> DataFrame:
    """Output bucket per phone of the valid traffic lines."""
    phones = parse_flow_lines(read_table(spark, data_dir, "flow_log_lines")).select("phone").distinct()
    return priority_buckets(phones, "phone", n, reserved)


# the same results in DuckDB SQL, used by the tests

_ACCESS_TOKENS = """
WITH l AS (SELECT *, CASE WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                          ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS t
           FROM access_log_lines)
"""

ACCESS_LOG_FIELD_FILTER_SQL = _ACCESS_TOKENS + "SELECT file_name, line_no, line FROM l WHERE len(t) >= 12"

ACCESS_LOG_CLEAN_SQL = _ACCESS_TOKENS + """
SELECT file_name, line_no, t[1] AS remote_addr, t[2] AS remote_user, substr(t[4], 2) AS time_local,
       t[7] AS request, CAST(t[9] AS INTEGER) AS status, t[10] AS body_bytes_sent, t[11] AS http_referer,
       CASE WHEN len(t) >= 13 THEN t[12] || ' ' || t[13] ELSE t[12] END AS http_user_agent
FROM l WHERE len(t) >= 12 AND regexp_full_match(t[9], '-?[0-9]+') AND TRY_CAST(t[9] AS INTEGER) < 400
"""

PAGE_VIEWS_VISITORS_SQL = """
SELECT count(*) AS pv, count(DISTINCT split_part(line, ' ', 1)) AS uv FROM access_log_lines
"""

TOP_REFERRERS_SQL = _ACCESS_TOKENS + """
SELECT t[11] AS referrer, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, t[11]) AS INTEGER) AS rank
FROM l WHERE len(t) > 10 GROUP BY t[11] QUALIFY rank <= 5
"""

ROUTE_LINES_SQL = """
SELECT DISTINCT line, CASE WHEN contains(line, 'probe-bot') THEN 'marked' ELSE 'other' END AS route FROM access_log_lines
"""

_FLOWS = """
WITH f AS (SELECT string_split(regexp_replace(line, '\t+$', ''), '\t') AS t FROM flow_log_lines),
p AS (SELECT t[2] AS phone, t[len(t) - 2] AS up, t[len(t) - 1] AS down FROM f WHERE len(t) >= 4),
v AS (SELECT phone, CAST(up AS BIGINT) AS up, CAST(down AS BIGINT) AS down FROM p
      WHERE regexp_full_match(up, '-?[0-9]+') AND regexp_full_match(down, '-?[0-9]+'))
"""

TRAFFIC_TOTALS_SQL = _FLOWS + """
SELECT phone, sum(up) AS up_flow, sum(down) AS down_flow, sum(up) + sum(down) AS sum_flow,
       CAST(CASE left(phone, 3) WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2 WHEN '139' THEN 3 ELSE 4 END AS INTEGER) AS bucket
FROM v GROUP BY phone
"""

PRIORITY_KEY_ROUTING_SQL = _FLOWS + """
SELECT phone, CAST(((CASE
         WHEN length(phone) >= 3 THEN 961 * ord(phone[1]) + 31 * ord(phone[2]) + ord(phone[3])
         WHEN length(phone) = 2 THEN 31 * ord(phone[1]) + ord(phone[2])
         WHEN length(phone) = 1 THEN ord(phone[1]) ELSE 0 END) % 4 + 4) % 4 AS INTEGER) AS bucket
FROM (SELECT DISTINCT phone FROM v)
"""
