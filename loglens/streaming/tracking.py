"""Tracking-log streams: ingest of new collector files, and per-minute visit
statistics committed together with the batch that produced them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.exprs import DIGITS13_PATTERN, json_doc, json_string, json_type
from loglens.plans.tracking import validate_lines

VISIT_PARTIAL_SCHEMA = "minute timestamp, language string, mid string, views bigint"


def start_ingest(lines: DataFrame, checkpoint: str, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Validate new lines and land them by type; rejects go to quarantine with their reason.

    Each batch writes under its batch id and overwrites it on a retry, so no line
    lands twice; the file source's checkpoint resumes after a stop.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        checked = validate_lines(batch.withColumnRenamed("file_path", "file_name").withColumn("line_no", F.lit(None).cast("long")))
        checked = checked.persist()
        try:
            checked.where("is_valid").select("log_type", F.col("line").alias("value")).write.mode("overwrite").partitionBy(
                "log_type"
            ).text(f"{out_dir}/valid/batch={batch_id}")
            checked.where(~F.col("is_valid")).select("file_name", "line", "reason").write.mode("overwrite").parquet(
                f"{out_dir}/quarantine/batch={batch_id}"
            )
        finally:
            checked.unpersist()

    writer = lines.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def start_minute_visits(lines: DataFrame, checkpoint: str, partial_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Store each batch's (minute, language, device) view counts under the batch id.

    A retried batch overwrites its own partials, so nothing counts twice, and a
    minute spread over several batches accumulates in ``visit_totals``.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        parts = F.split(F.col("line"), r"\|", -1)
        doc = json_doc(F.get(parts, 1))
        base = batch.select(F.size(parts).alias("n"), F.get(parts, 0).alias("ms"), doc.alias("doc"))
        has_cm = F.coalesce(json_type(F.col("doc"), "$.cm").startswith("OBJECT"), F.lit(False))
        ok = base.where((F.col("n") == 2) & F.col("ms").rlike(DIGITS13_PATTERN) & has_cm)
        partial = ok.groupBy(
            F.date_trunc("minute", F.timestamp_millis(F.col("ms").cast("bigint"))).alias("minute"),
            json_string(F.col("doc"), "$.cm.l").alias("language"),
            json_string(F.col("doc"), "$.cm.mid").alias("mid"),
        ).agg(F.count(F.lit(1)).alias("views"))
        partial.write.mode("overwrite").parquet(f"{partial_dir}/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start()


def visit_totals(spark, partial_dir: str) -> DataFrame:
    """Views and exact distinct visitors per minute and language over all committed batches."""
    partials = spark.read.schema(VISIT_PARTIAL_SCHEMA + ", batch bigint").parquet(partial_dir)
    return partials.groupBy("minute", "language").agg(F.sum("views").alias("views"), F.count_distinct("mid").alias("visitors"))
