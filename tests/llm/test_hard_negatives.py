import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loglens.llm import hard_negatives as mining

FIELDS = "vec_id long, label int, embedding array<float>, score string, place int"


def plain(rows, every, scale=256):
    """All rows against all anchors, one by one."""
    import math

    rows = [(i, label, [math.floor(x * scale) for x in v]) for i, label, v, *_ in rows]
    out = set()
    for anchor, own, q in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, label) for i, label, v in rows if i != anchor)
        for positive, pos_id, _ in [r for r in scored if r[2] == own][:5]:
            near = [r for r in scored if r[2] != own and 50 * -positive <= 100 * -r[0] <= 95 * -positive]
            out |= {(anchor, pos_id, k + 1, r[1], -positive, -r[0]) for k, r in enumerate(near[:3])}
    return out


def mined(spark, rows, every):
    found = mining.hard_negatives(spark.createDataFrame(rows, FIELDS), F.col("vec_id") % every == 0)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("spread", [0.02, 0.3, 1.5])
def test_equals_comparing_all(spark, monkeypatch, spread):
    """Tight, loose and shapeless clusters of any length, with many copies of one vector."""
    monkeypatch.setattr(mining, "ANCHORS", 20)
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(900):
        size = draw.choice([0.1, 1, 1, 5])
        v = [size * (c + draw.gauss(0, spread)) for c in draw.choice(centres)]
        rows.append((i, draw.randint(0, 3), v if i % 4 else [0.5, 0.5, 0.0, 0.0, 1.0, 0.25], "x", 1))
    rows = [(i, label, [float(F32(x)) for x in v], *rest) for i, label, v, *rest in rows]
    assert mined(spark, rows, 15) == plain(rows, 15)


def F32(x):
    import numpy as np

    return np.float32(x)


def test_feasible_rows_are_few_and_complete():
    import numpy as np

    draw = np.random.default_rng(1)
    cells = np.round(1000 * draw.normal(size=(2000, 5)) * [3, 1, 1, 1, 1]).astype(np.int32)
    values, lengths = mining._directions(cells)
    lists = np.argsort(values, axis=0).astype(np.uint16).T
    queries = cells[:40]
    floor = (0.97 * lengths[:40] * lengths.max()).astype(np.int64) // 2
    focus, begins, ends = mining.feasible(queries, floor, values, lists, lengths.max())
    scores = queries.astype(np.int64) @ cells.T.astype(np.int64)
    found = defaultdict(set)
    for q, rows, _ in mining._candidates(queries, floor, cells, lists):
        for a, b in zip(q.tolist(), rows.tolist(), strict=True):
            found[a].add(b)
    for q in range(40):
        assert found[q] == set(np.flatnonzero(scores[q] >= floor[q]).tolist())
    assert (ends - begins).min(axis=1).mean() < 1500


def test_rows_that_take_no_part(spark):
    good = [(i, i % 2, [1.0 + i / 10, 1.0], None, None) for i in range(8)]
    bad = [(10, None, [1.0, 1.0]), (20, 1, None), (30, 1, [None, 1.0]), (40, 1, [float("nan"), 1.0])]
    bad += [(50, 1, [float("inf"), 0.0]), (60, 1, [1e30, 1.0]), (None, 1, [1.0, 1.0])]
    found = mined(spark, good + good[:3] + [(*r, None, None) for r in bad], 1)
    assert found == plain(good, 1) and found
    assert mined(spark, [], 1) == set()
    short = [(0, 1, [2.0, 0.0, 1.0]), (1, 1, [2.0]), (2, 2, [1.0, 5.0]), (3, 2, [])]
    padded = [(i, label, (v + [0.0] * 3)[:3]) for i, label, v in short]
    assert mined(spark, [(*r, None, None) for r in short], 1) == plain(padded, 1) != set()
