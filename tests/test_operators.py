"""Operators checked against brute-force Python versions on small rows built here,
including a hot key, null keys, ties and repeated rows."""

import datetime as dt
import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from loglens.functions.attributes import pack_attributes, read_attribute, set_attribute
from loglens.functions.exprs import half_up_ratio, line_tokens
from loglens.operators.pairing import pair_once
from loglens.operators.scan import Scan, prefix_scan
from loglens.plans import graph
from loglens.plans.reports import classify_lateness
from loglens.plans.weblogs import java_prefix_hash


def _keyed_rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", None, "c"])
        rows.append((key, i, (i // 37) * 3600 + rnd.randint(0, 3599), rnd.choice([None, rnd.randint(-5, 20)])))
    return rows


def test_prefix_scan_matches_sequential_scan(spark):
    rows = _keyed_rows()
    df = spark.createDataFrame(rows, "k string, seq int, t long, v int")
    out = prefix_scan(
        df,
        ["k"],
        [F.col("seq")],
        (F.col("t") / 3600).cast("long"),
        [
            Scan("run_sum", "sum", F.col("v")),
            Scan("n", "count"),
            Scan("max_before", "max", F.col("v"), inclusive=False),
            Scan("prev", "lag", F.col("v")),
        ],
    ).collect()
    got = {r.seq: (r.run_sum, r.n, r.max_before, r.prev) for r in out}
    assert len(got) == len(rows)
    state = {}
    for k, seq, _, v in sorted(rows, key=lambda r: r[1]):
        s = state.setdefault(k, {"sum": 0, "n": 0, "max": None, "prev": None, "seen": False})
        before_max, prev = s["max"], (s["prev"] if s["seen"] else None)
        s["sum"] += v or 0
        s["n"] += 1
        if v is not None:
            s["max"] = v if s["max"] is None else max(s["max"], v)
        s["prev"], s["seen"] = v, True
        assert got[seq] == (s["sum"], s["n"], before_max, prev), seq


def test_line_tokens_follow_jvm_split(spark):
    df = spark.createDataFrame([("a b",), ("a  b",), ("a b  ",), ("",), ("   ",), (" a",), (None,)], "s string")
    got = [r.t for r in df.select(line_tokens(F.col("s"), " ").alias("t")).collect()]
    assert got == [["a", "b"], ["a", "", "b"], ["a", "b"], [], [], ["", "a"], None]


def test_half_up_ratio_is_exact(spark):
    pairs = [(n, d) for d in range(1, 60) for n in range(0, 3 * d)] + [(5, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", half_up_ratio("n", "d").alias("r")).collect()
    for r in got:
        if r.d == 0:
            assert r.r is None
        else:
            from decimal import ROUND_HALF_UP, Decimal

            want = float((Decimal(r.n) / Decimal(r.d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            assert r.r == want, (r.n, r.d)


def test_java_prefix_hash(spark):
    def jhash(s):
        h = 0
        for ch in s[:3]:
            h = 31 * h + ord(ch)
        return h

    words = ["13912345678", "1", "12", "", "abc", "zz9x"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.h for r in df.select(java_prefix_hash(F.col("w")).alias("h")).collect()]
    assert got == [jhash(w) for w in words]


def test_attributes_read_and_set(spark):
    # made-up packed summaries for the test, one with a malformed pair and a repeated key
    df = spark.createDataFrame([("a=1|b=2|b=3",), ("a|b=x=y|c=",), (None,)], "t string")
    got = df.select(
        read_attribute(F.col("t"), "b").alias("b"),
        read_attribute(F.col("t"), "c").alias("c"),
        set_attribute(F.col("t"), "b", F.lit("9")).alias("set"),
    ).collect()
    assert [(r.b, r.c) for r in got] == [("2", None), (None, ""), (None, None)]
    assert got[0].set == "a=1|b=9|b=9" and got[1].set == "a|b=x=y|c="
    packed = spark.range(1).select(pack_attributes([("k", F.lit("v")), ("n", F.lit(None).cast("long"))]).alias("p")).first().p
    assert packed == "k=v|n="


def _pair_brute(events):
    waiting, out = {}, []
    for e in sorted(events, key=lambda e: (e["order"], e["side"])):
        w = waiting.get(e["key"])
        if w is not None and w["side"] != e["side"]:
            a, b = (w, e) if w["side"] == 0 else (e, w)
            out.append((e["key"], a["id"], b["id"]))
            waiting[e["key"]] = None
        else:
            waiting[e["key"]] = e
    return sorted(out)


def test_pair_once_matches_state_machine(spark):
    rnd = random.Random(3)
    events = []
    for i in range(500):
        key = 1 if rnd.random() < 0.5 else rnd.randint(2, 6)
        events.append({"key": key, "order": i, "side": rnd.randint(0, 1), "id": i, "t": i // 40})
    events += [dict(e) for e in events if e["id"] % 7 == 0]  # exact copies: ties in the order
    df = spark.createDataFrame([Row(**e) for e in events]).repartition(7)
    for _ in range(3):
        pairs = pair_once(df, "key", "side", [F.col("order")], F.col("t"), ["id"]).collect()
        got = sorted((r.key, r.a.id, r.b.id) for r in pairs)
        assert got == _pair_brute(events)


def test_common_friends_matches_brute_force(spark):
    rnd = random.Random(11)
    edges = {(p, f) for p in range(30) for f in range(12) if rnd.random() < 0.3}
    edges |= {(p, 99) for p in range(30)}  # friend 99 is listed by everyone: a hot friend
    df = spark.createDataFrame(sorted(edges), "person long, friend long")
    got = {(r.person_a, r.person_b): r.common_friends for r in graph.common_friends(df).collect()}
    lists = {}
    for p, f in edges:
        lists.setdefault(p, set()).add(f)
    want = {}
    for a in lists:
        for b in lists:
            if a < b and lists[a] & lists[b]:
                want[(a, b)] = sorted(lists[a] & lists[b])
    assert got == want


def test_lateness_follows_record_order(spark):
    base = dt.datetime(2026, 3, 5, 20, 0, 0)
    secs = [0, 5, 30, 12, 19, 20, 41, 29, 33, 60, 50]
    rows = [(base + dt.timedelta(seconds=i), 0, i, base + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    df = spark.createDataFrame(rows, "arrival_ts timestamp, topic_partition int, msg_offset long, ts timestamp")
    got = {r.msg_offset: r.late for r in classify_lateness(df).collect()}
    high = None
    for i, s in enumerate(secs):
        end = (s // 3) * 3 + 3
        want = high is not None and end <= high - 10
        assert got[i] == want, (i, s)
        high = s if high is None else max(high, s)


def test_split_select_and_group_concat(spark):
    from loglens.functions.aggregates import group_concat_distinct
    from loglens.operators.labels import split_select

    df = spark.range(6).withColumn("n", F.col("id"))
    rules = {"even": F.col("n") % 2 == 0, "small": F.col("n") < 2}
    assert sorted(r.n for r in split_select(df, rules, ["even"]).collect()) == [0, 2, 4]
    assert sorted(r.n for r in split_select(df, rules, ["even", "small"]).collect()) == [0, 1, 2, 4]
    vals = spark.createDataFrame([("g", "12"), ("g", "1"), ("g", "12"), ("g", None)], "g string, v string")
    assert vals.groupBy("g").agg(group_concat_distinct("v").alias("s")).first().s == "1,12"


def test_encode_messages_and_delimited_scan(spark, tmp_path):
    from loglens.sources.files import delimited_scan, write_format
    from loglens.sources.topics import encode_messages

    df = spark.createDataFrame([(1, "a", 2.5)], "id int, name string, x double")
    msg = encode_messages(df, ["id", "name"], "out").first()
    assert (msg.key, msg.value, msg.topic) == ("1|a", '{"id":1,"name":"a","x":2.5}', "out")
    path = tmp_path / "ratings.dat"
    path.write_text('1::"toy"::5\n2::box::x\n')  # made-up rating lines for the test
    rows = delimited_scan(spark, str(path), "::", "id int, item string, stars int").collect()
    assert [tuple(r) for r in rows] == [(1, '"toy"', 5), (2, "box", None)]
    write_format(df, str(tmp_path / "as_text"), "text")
    assert spark.read.text(str(tmp_path / "as_text")).first().value == '{"id":1,"name":"a","x":2.5}'


def test_bucket_files_follow_total_order(spark, sf_small, tmp_path):
    from loglens.plans import weblogs

    out = str(tmp_path / "traffic")
    totals = weblogs.traffic_totals_job(spark, sf_small, output_dir=out)
    assert spark.read.parquet(out).count() == totals.count()
    for bucket in range(5):
        rows = (
            spark.read.parquet(f"{out}/bucket={bucket}")
            .withColumn("f", F.input_file_name())
            .withColumn("i", F.monotonically_increasing_id())
            .orderBy("f", "i")
            .collect()
        )
        flows = [r.sum_flow for r in rows]
        assert flows == sorted(flows, reverse=True)


def test_lookup_keeps_null_keys_with_any_join(spark):
    from loglens.operators.lookup import lookup

    facts = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (None, "d")], "k long, v string")
    dim = spark.createDataFrame([(1, "one"), (3, "three")], "k long, name string")
    for joined in (lookup(facts, dim, "k"), lookup(facts, dim.hint("merge"), "k")):
        got = sorted((r.v, r.name) for r in joined.collect())
        assert got == [("a", "one"), ("b", None), ("c", None), ("d", None)]


def test_dashboard_series_with_as_of(spark):
    import datetime as dt

    from loglens.plans.warehouse import series_of

    days = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [(d, i, 10 * i, 100 * i, "Y" if d.isoweekday() == 7 else "N", "Y" if (d + dt.timedelta(days=1)).day == 1 else "N") for i, d in enumerate(days)]
    summary = spark.createDataFrame(rows, "dt date, day_count long, wk_count long, mn_count long, is_weekend string, is_monthend string")
    got = {(r.grain, r.dt): r.active for r in series_of(summary, "2026-04-15").collect()}
    day_rows = sorted(d for g, d in got if g == "day")
    assert day_rows == [dt.date(2026, 4, 6) + dt.timedelta(days=i) for i in range(4)]  # Apr 6..9 exist within the ten days to as_of
    assert ("week", dt.date(2026, 4, 9)) in got and ("month", dt.date(2026, 3, 31)) in got
    assert got[("month", dt.date(2026, 4, 9))] == 100 * 39


def test_a_popular_friend_is_spread_over_several_rows(spark, monkeypatch):
    monkeypatch.setattr(graph, "LISTERS", 3)
    monkeypatch.setattr(graph, "PAIRS", 10)
    edges = [(p, 100) for p in range(11)] + [(p, 101) for p in (2, 5, 7)]
    got = {(r.person_a, r.person_b): r.common_friends for r in graph.common_friends(spark.createDataFrame(edges, "person long, friend long")).collect()}
    assert got == {(a, b): [100, 101] if {a, b} <= {2, 5, 7} else [100] for a in range(11) for b in range(a + 1, 11)}


def test_edges_are_shuffled_once_to_list_the_people_of_each_friend(spark):
    rows = [(1, 7), (2, 7), (2, 7), (3, 7), (1, 8), (3, 8), (3, 8), (1, 9), (1, 9), (None, 7), (None, 7), (2, None), (3, None)]
    edges = spark.createDataFrame(rows, "person long, friend long")
    shared = graph.common_friends(edges.distinct())
    plan = shared._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2  # by friend, then by person
    for found in (shared, graph.common_friends(edges)):
        assert {tuple(r[:2]): r.common_friends for r in found.collect()} == {(1, 2): [7], (1, 3): [7, 8], (2, 3): [7]}
    assert graph.common_friends(edges.where("friend = 9")).count() == 0
