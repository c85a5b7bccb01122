"""Stored layouts and small reports, with hand-written rows and results.  All names, ids
and log lines here are made up for the tests."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from loglens.plans import devices, funnels, layouts, reports, weblogs
from loglens.sources.files import scan_small_files


def test_files_follow_on_from_each_other(spark, tmp_path):
    rows = [(i, p) for i, p in enumerate([5.0, None, float("nan"), 5.0, 1.0, 9.0, None, 2.0] * 20)]
    path = str(tmp_path / "ordered")
    order = [F.col("price").desc_nulls_last(), F.col("id")]
    layouts.write_in_order(spark.createDataFrame(rows, "id long, price double").repartition(5), path, order, files=4)
    parts = [spark.read.parquet(p).collect() for p in sorted(glob.glob(f"{path}/*.parquet"))]
    found = [r for part in parts for r in part]
    assert len([p for p in parts if p]) == 4
    assert [r.position for r in found] == list(range(1, len(rows) + 1))
    nan, null = [i for i, p in rows if p != p], [i for i, p in rows if p is None]
    numbers = sorted((-p, i) for i, p in rows if p is not None and p == p)
    assert [r.id for r in found] == nan + [i for _, i in numbers] + null


def test_users_keep_to_one_bucket(spark, sf_tiny):
    users = layouts.user_bucket_layout(spark, sf_tiny, buckets=4, table="bucket_test").collect()
    actions = spark.read.parquet(f"{sf_tiny}/user_actions.parquet")
    assert {r.user_id: r.actions for r in users} == {r.user_id: r["count"] for r in actions.groupBy("user_id").count().collect()}
    assert len(users) == len({r.user_id for r in users})
    assert {r.bucket for r in users} == {0, 1, 2, 3}
    plan = spark.table("loglens.bucket_test").groupBy("user_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_small_files_share_tasks(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"{i}.txt").write_bytes(b" a \r\n\nb" if i else b"")
    lines = scan_small_files(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() == 1
    assert sorted((r.file_name, r.line) for r in lines.collect()) == sorted((f"{i}.txt", t) for i in range(1, 40) for t in (" a ", "", "b"))


def test_funnel_counts_sessions_in_flow_order(spark):
    visits = {"a": [1, 9, 2, 2, 3], "b": [2, 1, 3], "c": [9], "d": [3, 2, 1, 2]}
    rows = [(s, p, f"2026-03-0{1 + (s == 'd')} {9 + i}:00:00") for s, pages in visits.items() for i, p in enumerate(pages)]
    actions = spark.createDataFrame(rows, "session_id string, page_id long, action_time string")
    found = {(r.day.day, r.step): tuple(r)[3:] for r in funnels.flow_funnel(actions, (1, 2, 3)).collect()}
    assert found == {
        (1, 1): (2, 1.0, None, None),
        (1, 2): (1, 0.5, 0, 0.0),
        (1, 3): (1, 0.5, 1, None),
        (2, 1): (1, 1.0, None, None),
        (2, 2): (1, 1.0, 1, 1.0),
        (2, 3): (0, 0.0, 0, 0.0),
    }


def _event_line(ms, mid, events, **fields):
    return f"{ms}|" + json.dumps({"cm": {"mid": mid, **fields}, "ap": "app", "et": events})


@pytest.fixture
def tracking_lines(spark):
    day = 1_772_400_000_000  # 2026-03-01 21:20 UTC

    def shown(action, goods, kind="display"):
        return {"ett": "1", "en": kind, "kv": {"action": action, "goodsid": goods}}

    lines = [
        _event_line(day, "m1", [shown("1", "g"), shown("2", "g"), shown("2", "g"), shown("1", "")], vn="1", os="x"),
        _event_line(day + 86_400_000, "m1", [shown("2", "g", "newsdetail"), shown("1", "g", "newsdetail")], vn="2"),
        json.dumps({"en": "start", "mid": "m1", "t": str(day - 1000), "vn": "0", "os": "y"}),
        json.dumps({"en": "start", "mid": "", "t": str(day)}),
        _event_line(day, "", [shown("2", "h")]),
    ]
    return spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")


def test_goods_engagement(tracking_lines):
    found = {tuple(r) for r in devices.goods_engagement(tracking_lines).collect()}
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert found == {(first, "g", 1, 2, 2.0, 0), (second, "g", 0, 0, None, 1), (first, "h", 0, 1, None, 0)}


def test_device_profile_takes_all_traits_from_the_latest_sighting(tracking_lines):
    (row,) = devices.device_profiles(tracking_lines).collect()
    assert (row.mid, row.active_days, row.starts, row.event_lines, row.vn, row.os) == ("m1", 2, 1, 2, "2", "")
    assert (row.last_seen - row.first_seen).total_seconds() == 86_401


def test_line_counters_fill_during_the_write(spark, sf_tiny, tmp_path):
    counters = Observation()
    kept = weblogs.access_log_clean_job(spark, sf_tiny, str(tmp_path / "clean"), counters)
    lines = spark.read.parquet(f"{sf_tiny}/access_log_lines.parquet").count()
    assert counters.get["kept"] == kept.count() == spark.read.text(str(tmp_path / "clean")).count()
    assert counters.get["kept"] + counters.get["dropped"] == lines


def test_lateness_within_one_busy_hour(spark):
    start = dt.datetime(2026, 3, 1, 20, 0, 0)
    rows = []
    for i in range(600):
        late = 30 if i % 7 == 0 else 0
        rows.append((start + dt.timedelta(seconds=i // 4), i % 3, i, start + dt.timedelta(seconds=i // 4 - late)))
    records = spark.createDataFrame(rows, "arrival_ts timestamp, topic_partition int, msg_offset long, ts timestamp")
    found = {r.msg_offset for r in reports.classify_lateness(records).where("late").collect()}
    expected, latest = set(), None
    for _, _, offset, ts in sorted(rows):
        end = start + dt.timedelta(seconds=((ts - start).total_seconds() // 3 + 1) * 3)
        if latest and end <= latest - dt.timedelta(seconds=10):
            expected.add(offset)
        latest = max(latest or ts, ts)
    assert found == expected and expected


COHORT_FILTERS = [
    ({"start_age": 30, "end_age": 40}, {"s1"}),
    ({"professionals": ("cook",)}, {"s2"}),
    ({"cities": ("Ulm",)}, {"s1"}),
    ({"sex": "female"}, {"s2"}),
    ({"keywords": ("mug",)}, {"s1"}),
    ({"category_ids": (7,)}, {"s2"}),
    ({}, {"s1", "s2", "s3"}),
]
