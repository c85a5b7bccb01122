import random
import re
from collections import Counter

import pytest

from loglens.llm import spelling

draw = random.Random(4)


def near(a, b):
    """Whether one inserted, deleted or replaced letter leads from a to b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts):
    """All words against all words."""
    runs = (re.sub("[A-Z]", lambda c: c[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 5 and n >= 3}
    forms, out = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        out[word] = (forms[word], n, len(others), counts.get(forms[word]))
    rows = set()
    for word, (form, *rest) in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, *rest))
    return rows


@pytest.mark.parametrize("part_words", [10_000, 6])
def test_equals_comparing_all(spark, monkeypatch, part_words):
    """Also when most parts are too large and are cut again."""
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    words = ["".join(draw.choices("abÉé", k=draw.randint(4, 9))) for _ in range(150)]
    words += [w + draw.choice("abé") for w in words[:60]] + ["a" * k for k in range(4, 12)]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=40)) for _ in range(200)]
    texts += ["Strasse STRASSE strasse strasße, Straße1straße straße " * 3, "", None]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    found = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(texts)


def test_long_words_and_empty_table(spark):
    long = "ab" * 20_000
    texts = [f"{long} {long[:-1]} {long[:999]}x{long[1000:]} " * k for k in (3, 1)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.n_near for r in spelling.spelling_variants(docs).collect()].count(2) == 1
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
