import random
import zlib
from collections import defaultdict

from loglens.llm.sharding import assign_shards


def test_shards_are_level_and_whole(spark):
    draw = random.Random(1)
    texts = [None, "", *(" ".join(draw.choices(["a", "bcd", "é"], k=draw.randint(1, 60))) for _ in range(6000))]
    rows = list(enumerate(texts + ["hot text"] * 3000)) + [(7, texts[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as shard", "1 as size")
    found = assign_shards(docs, 8).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in rows)
    shards, homes = defaultdict(list), defaultdict(set)
    for r in found:
        text = (rows[r.doc_id][1] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        shards[r.shard].append(r)
        homes[text].add(r.shard)
    assert set(shards) == set(range(8))
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    for measure in (lambda r: r["size"], lambda r: 1):
        loads = [sum(map(measure, own)) for own in shards.values()]
        assert max(loads) < 1.02 * sum(loads) / 8
    assert all(len(h) == 1 for t, h in homes.items() if t != b"hot text")


def test_only_a_group_larger_than_a_shard_is_split(spark):
    texts = [f"text {i % 500}" for i in range(2000)] + ["half a shard"] * 230 + ["two shards"] * 1100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    homes, loads = defaultdict(set), defaultdict(int)
    for r in assign_shards(docs, 8).collect():
        homes[texts[r.doc_id]].add(r.shard)
        loads[r.shard] += 1
    assert {t for t, found in homes.items() if len(found) > 1} == {"two shards"}
    assert max(loads.values()) < 1.02 * len(texts) / 8


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
