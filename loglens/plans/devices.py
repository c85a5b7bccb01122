"""App reports from the tracking logs: engagement with goods, and one profile per device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.exprs import json_string
from loglens.plans.tracking import base_fields, events_of, start_lines
from loglens.sources.tables import read_table

TRAITS = ["uid", "vn", "os", "ba", "md", "ar", "l"]


def goods_engagement(lines: DataFrame) -> DataFrame:
    """Impressions, clicks, click rate and loaded detail pages per day and item."""
    events = events_of(base_fields(lines), keep=["server_time"])
    kv = F.col("kv")
    named = events.where(kv["goodsid"] != "").select(
        F.to_date(F.timestamp_millis("server_time")).alias("day"),
        kv["goodsid"].alias("goodsid"),
        F.concat_ws(" ", "event_name", kv["action"]).alias("what"),
    )
    kinds = {"impressions": "display 1", "clicks": "display 2", "detail_views": "newsdetail 2"}
    counts = named.where(F.col("what").isin(list(kinds.values()))).groupBy("day", "goodsid").agg(
        *[F.count_if(F.col("what") == what).alias(name) for name, what in kinds.items()]
    )
    rate = F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions"))
    return counts.select("day", "goodsid", "impressions", "clicks", rate.alias("click_rate"), "detail_views")


def goods_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each item was shown, clicked and read in the app, per day."""
    return goods_engagement(read_table(spark, data_dir, "tracking_log_lines"))


def device_profiles(lines: DataFrame) -> DataFrame:
    """One row per device: first and last sighting, activity, and its latest traits.

    Sightings are reduced to one row per device and day first, so a device that sends a
    large share of all lines costs no more than its days.
    """
    events = base_fields(lines).select(
        "mid", F.col("server_time").alias("ms"), "file_name", "line_no", F.lit(0).alias("start"), F.struct(*TRAITS).alias("traits")
    )
    fields = [F.coalesce(json_string(F.col("doc"), f"$.{f}"), F.lit("")).alias(f) for f in TRAITS]
    starts = start_lines(lines).select(
        "mid", F.col("t").alias("ms"), "file_name", "line_no", F.lit(1).alias("start"), F.struct(*fields).alias("traits")
    )
    seen = events.where("mid != ''").unionByName(starts)
    days = seen.groupBy("mid", F.to_date(F.timestamp_millis("ms")).alias("day")).agg(
        F.min("ms").alias("first"),
        F.max(F.struct("ms", "file_name", "line_no", "traits")).alias("last"),
        F.sum("start").alias("starts"),
        F.count(F.lit(1)).alias("lines"),
    )
    devices = days.groupBy("mid").agg(
        F.timestamp_millis(F.min("first")).alias("first_seen"),
        F.max("last").alias("last"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("starts").alias("starts"),
        F.sum(F.col("lines") - F.col("starts")).alias("event_lines"),
    )
    last_seen = F.timestamp_millis("last.ms").alias("last_seen")
    return devices.select("mid", "first_seen", last_seen, "active_days", "starts", "event_lines", "last.traits.*")


def device_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device table: when each app device was seen and what it reported last."""
    return device_profiles(read_table(spark, data_dir, "tracking_log_lines"))
