"""Event-time window counts as native Structured Streaming aggregations.

Windows are grouped with ``window``/``session_window`` under a watermark of
``delay``; in append mode a window is emitted once, when the watermark passes
its end, and its state is then dropped, so state stays bounded.  Records later
than the watermark are dropped by Spark; the report job in
``streaming.reports`` keeps them as a second output instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.plans.reports import parsable_reports


def window_counts_stream(
    records: DataFrame,
    size: str = "5 seconds",
    slide: str | None = None,
    keys: tuple[str, ...] = ("type",),
    delay: str = "10 seconds",
) -> DataFrame:
    """Tumbling (or, with ``slide``, sliding) window counts per key, final per window."""
    reports = parsable_reports(records).withWatermark("ts", delay)
    w = F.window("ts", size, slide) if slide else F.window("ts", size)
    agg = reports.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("count"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "count")


def session_counts_stream(records: DataFrame, gap: str = "5 seconds", delay: str = "10 seconds") -> DataFrame:
    """Per viewer, sessions closing after ``gap`` of event-time silence."""
    reports = parsable_reports(records).withWatermark("ts", delay)
    agg = reports.groupBy("username", F.session_window("ts", gap).alias("s")).agg(F.count(F.lit(1)).alias("count"))
    return agg.select("username", F.col("s.start").alias("window_start"), F.col("s.end").alias("window_end"), "count")
