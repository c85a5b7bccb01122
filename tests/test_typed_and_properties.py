"""Typed event tables against a plain Python rebuild, and properties of the
blocked scan over generated inputs."""

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.operators.scan import Scan, prefix_scan


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    n=st.integers(min_value=1, max_value=120),
    hot=st.floats(min_value=0.0, max_value=0.9),
    block_size=st.integers(min_value=1, max_value=50),
    seed=st.integers(min_value=0, max_value=10_000),
)
def test_prefix_scan_does_not_depend_on_block_size(spark, n, hot, block_size, seed):
    rnd = random.Random(seed)
    rows = [("h" if rnd.random() < hot else rnd.choice(["a", "b", None]), i, rnd.randint(-3, 9)) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, seq int, v int")
    out = prefix_scan(
        df, ["k"], [F.col("seq")], (F.col("seq") / block_size).cast("long"), [Scan("s", "sum", F.col("v")), Scan("r", "count")]
    ).collect()
    got = {r.seq: (r.s, r.r) for r in out}
    totals, counts = {}, {}
    for k, seq, v in rows:
        totals[k] = totals.get(k, 0) + v
        counts[k] = counts.get(k, 0) + 1
        assert got[seq] == (totals[k], counts[k])
