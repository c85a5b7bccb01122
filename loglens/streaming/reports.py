"""The event-time viewing report as a stream, with late records as a second output.

Spark's own watermark advances once per micro-batch and drops late rows
silently.  The report needs the record-level rule instead: a record is late when
its 3-second window ended at or before the largest ``dt`` of all earlier records
minus 10 seconds.  Each batch therefore carries the largest ``dt`` seen so far,
ranks its own records in arrival order with the blocked scan, adds the on-time
counts to the stored counts (rewriting only the days whose windows it touched)
and writes its late records under its batch id.
Batches must arrive in arrival order, as a topic delivers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.scan import Scan, prefix_scan
from loglens.plans.reports import DISORDER_SECONDS, REPORT_WINDOW, parsable_reports, parse_reports
from loglens.sources.topics import arrival_block, arrival_order
from loglens.streaming.store import DayVersionedTable, VersionedTables, keyed_add

REPORT_TABLES = {"high": "high timestamp"}
COUNT_SCHEMA = "day date, window_end timestamp, type string, area string, count bigint"
LATE_SCHEMA = "topic_partition int, msg_offset bigint, dt timestamp, type string, area string, window_end timestamp, watermark timestamp"


class EventTimeReportStream:
    def __init__(self, state_dir: str, out_dir: str | None = None):
        self.state_dir = state_dir.rstrip("/")
        self.tables = VersionedTables(self.state_dir, REPORT_TABLES)
        self.count_table = DayVersionedTable(self.state_dir, "counts", COUNT_SCHEMA)
        self.out_dir = out_dir

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reports = parsable_reports(batch)
        high_before = self.tables.read(spark, "high", batch_id - 1)
        carried = high_before.agg(F.max("high")).scalar()
        scanned = prefix_scan(
            reports, [], arrival_order(), arrival_block("hour"), [Scan("__m", "max", F.col("ts"), inclusive=False)]
        )
        seen = F.greatest(F.col("__m"), carried)
        watermark = seen - F.expr(f"INTERVAL {DISORDER_SECONDS} SECONDS")
        classified = (
            scanned.withColumn("window_end", F.window("ts", REPORT_WINDOW).end)
            .withColumn("watermark", watermark)
            .withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))
        ).persist()
        on_time = None
        try:
            on_time = (
                classified.where(~F.col("late"))
                .groupBy(F.to_date("window_end").alias("day"), "window_end", "type", "area")
                .agg(F.count(F.lit(1)).alias("count"))
            ).persist()
            # The days of the windows this batch counts: a handful of dates.
            touched = sorted(r.day for r in on_time.select("day").distinct().collect())
            old = self.count_table.read(spark, batch_id - 1, touched)
            counts = keyed_add(old, on_time, ["day", "window_end", "type", "area"], "count")
            high = high_before.unionByName(reports.select(F.col("ts").alias("high"))).agg(F.max("high").alias("high"))
            late = classified.where("late").select("topic_partition", "msg_offset", F.col("ts").alias("dt"), "type", "area", "window_end", "watermark")
            late.write.mode("overwrite").parquet(f"{self.state_dir}/late/batch={batch_id}")
            self.count_table.write(spark, counts, touched, batch_id)
            self.tables.write(high, "high", batch_id)
            if self.out_dir:
                message = F.to_json(F.struct("window_end", "type", "area", "count")).alias("value")
                on_time.select(message).write.mode("overwrite").text(f"{self.out_dir}/batch={batch_id}")
        finally:
            if on_time is not None:
                on_time.unpersist()
            classified.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start()

    def counts(self, spark, last_batch: int) -> DataFrame:
        return self.count_table.read(spark, last_batch).drop("day")

    def late_records(self, spark) -> DataFrame:
        return spark.read.schema(LATE_SCHEMA + ", batch bigint").parquet(f"{self.state_dir}/late").drop("batch")


def start_running_totals(stream: DataFrame, checkpoint: str, sink_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Cumulative records per type, kept by Spark's state store; the full table is
    published after every batch under its batch id."""
    totals = parse_reports(stream).where("is_obj").groupBy("type").agg(F.count(F.lit(1)).alias("total"))

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
