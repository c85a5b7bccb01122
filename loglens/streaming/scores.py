"""The score ETL stream: each message flattened into one row per data element,
stamped with the area of its country from a lookup re-read about every 60 s.

The lookup is a small dimension (areas and their country lists).  It is loaded
on the driver side of ``foreachBatch`` through a caller-given loader, cached,
and replaced only when a reload returns rows, so an empty reload keeps the old
map.  Rows are written as JSON messages under their batch id, so a retried
batch overwrites its own output.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.plans.scores import country_areas, enrich_scores


class ScoreEnrichStream:
    def __init__(self, load_lookup: Callable[[SparkSession], DataFrame], out_dir: str, refresh_seconds: float = 60.0):
        self.load_lookup = load_lookup
        self.out_dir = out_dir.rstrip("/")
        self.refresh_seconds = refresh_seconds
        self._areas: DataFrame | None = None
        self._loaded_at = float("-inf")

    def areas(self, spark: SparkSession) -> DataFrame:
        """The current code-to-area map, reloaded when older than the refresh interval."""
        if time.monotonic() - self._loaded_at >= self.refresh_seconds:
            fresh = country_areas(self.load_lookup(spark)).persist()
            if fresh.limit(1).count() > 0:
                if self._areas is not None:
                    self._areas.unpersist()
                self._areas = fresh
            else:
                fresh.unpersist()
            self._loaded_at = time.monotonic()
        if self._areas is None:
            return spark.createDataFrame([], "code string, area string")
        return self._areas

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = enrich_scores(batch, self.areas(batch.sparkSession))
        message = F.to_json(F.struct(*rows.columns)).alias("value")
        rows.select(message).write.mode("overwrite").text(f"{self.out_dir}/batch={batch_id}")

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


ENRICHED_SCHEMA = (
    "topic_partition int, msg_offset bigint, element_index int, dt string, country_code string, "
    "area string, type string, score double, level string"
)


def read_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    """The JSON messages written by the stream, parsed back into columns."""
    lines = spark.read.text(out_dir)
    return lines.select(F.from_json("value", ENRICHED_SCHEMA).alias("r")).select("r.*")
