import re

from loglens.llm import decontamination
from loglens.llm.decontamination import decontaminate, match_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1) if item else ():
            for j in range(len(own) - size + 1):
                if own[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(name))
    return len(own), len(hit), sorted(found)


def letters(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


ITEMS = [(1, letters(0, 20)), (2, letters(100, 13)), (3, "Tiny item"), (10, letters(5, 14)), (4, ""), (5, None), (6, "é2 ß")]
DOCS = [
    (1, letters(0, 13) + ". " + letters(3, 17).upper()),
    (2, "x " + letters(100, 12) + " y " + letters(100, 13)),
    (3, "a TINY, item! b tiny" + " item" * 3),
    (4, None),
    (5, ""),
    (5, ""),
    (None, "É2 ß é2-ß"),
    (7, letters(0, 12)),
    (8, (letters(200, 50) + " ") * 200 + letters(4, 16)),
    (9, "tiny"),
    (10, "item ..."),
]


def check(spark, items):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "1 as n_hit", "2 as items")
    found = match_benchmark(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = sorted((r.row.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in found)
    assert got == sorted((i or 0, *brute(t, items)) for i, t in DOCS)


def test_hits_match_a_search_of_every_window(spark):
    check(spark, ITEMS)


def test_hits_are_the_same_with_a_benchmark_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)
    check(spark, ITEMS)


def test_only_long_items_and_empty_tables(spark):
    check(spark, ITEMS[:2])
    check(spark, [])
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert match_benchmark(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).count() == 0


def test_removal_keeps_clean_documents_and_columns(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "'k' as n_words")
    kept = decontaminate(docs, spark.createDataFrame(ITEMS[:2], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 5, 5, 7, 8, 9, 10]
