import random
import re

import pytest

from loglens.llm.license_scan import TEMPLATES, scan_licenses

draw = random.Random(2)


def prose(count):
    return " ".join(f"w{draw.randrange(10**5)}" for _ in range(count))


def test_every_notice_is_found_wherever_it_stands(spark):
    rows, expected = [], []
    for i in range(300):
        name, text = TEMPLATES[i % len(TEMPLATES)]
        rows.append((i, f"{prose(draw.randrange(80))} {text.upper() if i % 2 else text} {prose(draw.randrange(80))}"))
        expected.append((i, name))
    rows += [(900, None), (901, ""), (902, "the MIT license"), (903, prose(5000)), (904, "under the Apache License, Version 2.0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as license")
    found = scan_licenses(docs).collect()
    assert sorted((r.doc_id, r.license) for r in found if r.doc_id != 904) == sorted(expected)
    assert all(r.containment == 1 for r in found if r.doc_id < 900)


def test_edited_long_notice_is_found(spark):
    words = TEMPLATES[4][1].split()
    words[30] = "changed"
    docs = spark.createDataFrame([(1, prose(33) + " " + " ".join(words)), (2, " ".join(words[:20]))], "doc_id long, text string")
    found = scan_licenses(docs).collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "GPL-3.0")] and 0.8 <= found[0].containment < 1


def test_notices_that_differ_in_a_few_words(spark):
    texts = dict(reversed(TEMPLATES)) | {"GPL-2.0": TEMPLATES[10][1], "GPL-3.0": TEMPLATES[4][1]}
    edited = texts["GPL-2.0"].replace("redistribute", "share")
    rows = [
        (1, f"{prose(9)} {texts['GPL-2.0']} {texts['GPL-3.0']}"),
        (2, f"{texts['AGPL-3.0']} {prose(200)} {edited}"),
        (3, edited),
        (4, f"{texts['LGPL-3.0']} {texts['LGPL-2.1']}"),
    ]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (1, "GPL-2.0"), (1, "GPL-3.0"), (2, "AGPL-3.0"), (2, "GPL-2.0"), (3, "GPL-2.0"), (4, "LGPL-2.1"), (4, "LGPL-3.0"),
    ]


def plain_licenses(text):
    """Licences by comparing every template with every place of the text."""

    def shingles(t):
        words = re.findall(r"[0-9a-z]+", t.lower())
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    own, found = shingles(text), []
    for i, (name, template) in enumerate(TEMPLATES):
        wanted = set(shingles(template))
        hits = [wanted & set(own[i : i + len(wanted)]) for i in range(len(own))]
        most = max(map(len, hits), default=0)
        if most >= 0.8 * len(wanted):
            found.append((name, (most / len(wanted), -i), max(hits, key=len), wanted))
    return {n for n, fit, hit, _ in found if not any(more > fit and hit <= other for _, more, _, other in found)}


def test_edited_notices_equal_a_search_of_every_place(spark):
    rows = []
    for i in range(200):
        words = TEMPLATES[i % len(TEMPLATES)][1].split()
        for _ in range(i // len(TEMPLATES) % 3):
            words[draw.randrange(len(words))] = "changed"
        rows.append((i, f"{prose(30)} {' '.join(words)} {prose(30)}"))
    found = {(r.doc_id, r.license) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(i, name) for i, text in rows for name in plain_licenses(text)}


def test_empty_table_and_short_template(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(empty).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(empty, [("x", "too short")])
