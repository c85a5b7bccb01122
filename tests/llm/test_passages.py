import random
import re

from loglens.llm.passages import drop_repeated_passages, repeated_passages

WORD = re.compile(r"[^\W_]+")
draw = random.Random(11)


def prose(count):
    return [f"w{draw.randrange(10**6)}" for _ in range(count)]


def windows(words, size):
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute(rows):
    """Words inside a window of 50 that an earlier document has, per document."""
    seen, found = set(), {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text.lower())
        hit = {i + k for i in range(len(words) - 49) if tuple(words[i : i + 50]) in seen for k in range(50)}
        if hit:
            found[doc_id] = len(hit)
        seen |= windows(words, 50)
    return found


def corpus():
    shared = [prose(n) for n in (49, 50, 51, 64, 90, 300)]
    rows = []
    for i in range(120):
        words = prose(draw.randrange(60))
        for passage in draw.sample(shared, draw.randrange(3)):
            words += [*passage, *prose(draw.randrange(1, 40))]
        text = "".join(w + draw.choice([" ", ", ", ".\n"]) for w in words)
        rows.append((i, text.upper() if i % 7 == 0 else text))
    return rows


def test_passages_match_comparing_all_windows(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {}
    for r in repeated_passages(docs).collect():
        assert r.n_words >= 50 and r.copy_of < r.doc_id
        found[r.doc_id] = found.get(r.doc_id, 0) + r.n_words
    expected = brute(rows)
    assert found == expected


def test_removal_leaves_one_copy_and_the_rest(spark):
    rows = corpus() + [(500, None), (501, ""), (502, " ".join(["again"] * 20))]
    rows += [(600, rows[5][1] * 3), (601, rows[5][1] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as spans", "1 as version")
    kept = drop_repeated_passages(docs)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts[500] is None and texts[501] == "" and texts[502] == rows[122][1] and 601 not in texts
    before, after = set(), set()
    for i, text in rows:
        before |= windows(WORD.findall((text or "").lower()), 1)
        after |= windows(WORD.findall((texts.get(i) or "").lower()), 1)
    assert len(before - after) <= 12
    assert not brute([(i, t) for i, t in texts.items() if t and i < 500])


def test_many_copies_over_many_partitions(spark):
    passage = " ".join(prose(80))
    rows = [(i, f"{' '.join(prose(5))} {passage}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = repeated_passages(docs)
    assert {r.doc_id for r in found.collect()} == set(range(1, 400))


def test_longer_copies_among_many_of_a_shorter_notice(spark):
    notice = prose(45)
    rows = [(i, " ".join(prose(20) + notice + prose(20))) for i in range(200)]
    for n in range(60):
        longer = prose(n % 7) + notice + prose(6 + n % 3)
        rows += [(first + n, " ".join(prose(20) + longer + prose(20))) for first in (-1000, 1000)]
    expected = brute(rows)
    assert len(expected) == 60
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_words for r in found} == expected
    assert all(r.copy_of == r.doc_id - 2000 for r in found)


def test_repeated_rows_count_as_one_document(spark):
    once, unnamed, short = (" ".join(prose(n)) for n in (80, 50, 49))
    rows = [(7, once)] * 3 + [(None, unnamed)] * 2 + [(8, short)] * 2 + [(9, once + " end"), (10, None), (10, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(r) for r in repeated_passages(docs).collect()] == [(9, 0, 80, 7)]
    kept = [tuple(r) for r in drop_repeated_passages(docs).collect()]
    expected = [(7, once), (None, unnamed), (8, short), (8, short), (9, "end"), (10, None), (10, None)]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(empty).count() == 0
    assert drop_repeated_passages(empty).count() == 0
