import hashlib
import os
import random

from pyspark.sql import functions as F

from loglens.llm.spot_signatures import ANCHORS, fingerprint_stability, similar_pairs, with_signatures

draw = random.Random(8)


def test_signatures_follow_common_words(spark):
    texts = ["The quick and the brown fox, of old times", "x q z", "", None, "the", "The END", "und zwar is das Brücke"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [len(r.s) for r in with_signatures(rows, "text", "s").collect()]
    assert found == [3, 3, 0, 0, 1, 1, 2]
    same = spark.createDataFrame([("It is (quick) brown!",), ("the QUICK -- Brown",)], "text string")
    assert len({tuple(r.s) for r in with_signatures(same, "text", "s").collect()}) == 1


def test_edited_texts_and_neighbours(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(-5, None), (10**12, ""), (10**12 + 1, "é"), (10**15, "abcé" * 9)], docs.schema)
    docs = docs.union(odd).withColumn("spots", F.lit(1))
    rows = sorted(docs.collect(), reverse=True)
    found = {r.doc_id: r for r in fingerprint_stability(docs).collect()}
    assert len(found) == len(rows)
    for row, after in zip(rows, rows[1:] + rows[:1], strict=True):
        text, got = row.text or "", found[row.doc_id]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + (after.text or "")[:cut]
        assert (got.n_chars, got.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got.near_next <= 1 and 0 <= got.near_edited <= 1
        if text == (after.text or ""):
            assert got.near_next == 1
    prose = [r for r in found.values() if r.n_chars > 500]
    assert sum(r.near_edited > r.near_next for r in prose) > 0.95 * len(prose)


def test_similar_pairs_match_comparing_all(spark):
    sets = [sorted(draw.sample(range(40), draw.randint(1, 12))) for _ in range(150)]
    for base in [sorted(draw.sample(range(1000), n)) for n in (5, 9, 20, 30)]:
        sets += [sorted(set(base) - {draw.choice(base)} | set(draw.sample(range(1000), k))) for k in (0, 1, 2, 3)]
    found = similar_pairs(spark.createDataFrame([(s,) for s in sets + sets[:9]], "fingerprint array<int>")).collect()
    texts = {" ".join(map(str, s)): set(s) for s in sets}
    expected = {(a, b) for a in texts for b in texts if a < b and len(texts[a] & texts[b]) >= 0.8 * len(texts[a] | texts[b]) - 1e-9}
    assert {(r.a, r.b) for r in found} == expected and len(found) == len(expected)


def test_empty_table_and_plan(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    found = fingerprint_stability(empty)
    assert found.count() == 0
    assert "Python" not in found._jdf.queryExecution().toString()


def test_long_runs_of_common_words(spark):
    texts = ["red " + "the " * 100_000 + "fox jumps", "the " * 100_000, "word " * 100_000, "of " + "x" * 1_000_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [len(r.s) for r in with_signatures(rows, "text", "s").collect()] == [1, 2, 2, 1]


def test_signatures_equal_a_plain_version(spark):
    """Each run of common words is followed by the next two content words."""
    common = set(ANCHORS.split())
    texts = [" ".join(draw.choices(["the", "of", "die", "fox", "red", "tree", "sky"], k=draw.randint(0, 12))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: len(r.s) for r in with_signatures(rows, "text", "s").collect()}
    for i, text in enumerate(texts):
        words, chains = text.split(), set()
        for at in range(1, len(words)):
            if words[at - 1] in common and words[at] not in common:
                end = at + 1
                while end < len(words) and words[end] in common:
                    end += 1
                chains.add(" ".join(words[at : end + 1]))
        pairs = {" ".join(words[at : at + 2]) for at in range(len(words))}
        assert found[i] == len(chains or pairs)
