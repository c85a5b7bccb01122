import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loglens.llm import pseudo_likelihood as lm
from loglens.llm.batches import word_chunks

draw = random.Random(9)


def sentence(count):
    """Made-up text in which each kind of word follows another in a fixed order."""
    kinds = [["the", "a"], ["cat", "dog", "bird"], ["sees", "likes"]]
    return " ".join(draw.choice(kinds[i % 3]) for i in range(count))


def test_texts_in_order_beat_shuffled_ones(spark):
    texts = [sentence(60) for _ in range(300)]
    model = lm.train(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(2), passes=3, batch=64)
    new = [sentence(60) for _ in range(50)]
    mixed = [" ".join(draw.sample(t.split(), 60)) for t in new]
    docs = spark.createDataFrame(list(enumerate(new + mixed)), "doc_id long, text string")
    got = {r.row.doc_id: r.log_likelihood for r in lm.score(docs, model).collect()}
    assert all(got[i] > got[i + 50] + 20 for i in range(50))
    # Once the kind is certain, only the choice within it is left: 2, 3 and 2 words.
    assert sum(got[i] for i in range(50)) / 50 == pytest.approx(-20 * math.log(12), rel=0.1)


def plain_score(known, counts, text):
    """The score of a text, word by word, with the counts of the whole vocabulary."""
    words = re.findall(r"[0-9a-z]+", text.lower())
    chunks = [next(word_chunks(pa.array([w]))) for w in words]
    ranks = {int(h): int(r) for h, r in zip(known.words, known.ranks, strict=True)}
    ending = {w: int(lm._endings(c)[0]) for w, c in zip(words, chunks, strict=True)}
    rank = {w: ranks.get(int(c.hashes[0]), lm.COMMON) for w, c in zip(words, chunks, strict=True)}
    limit = lm.SEEN - lm.SEEN_ENDINGS
    kinds = [rank[w] + 1 if rank[w] + 1 < limit else limit + ending[w] % lm.SEEN_ENDINGS for w in words]
    weights = [w.astype(float) for w in known.weights]
    total = 0.0
    for i, word in enumerate(words):
        alone = rank[word] < lm.ALONE
        if alone:
            digits = 2 + rank[word] % 14, rank[word] // 14 % 16, rank[word] // 14 // 16
        else:
            digits = ending[word] // 256, ending[word] // 16 % 16, ending[word] % 16
        seen = sum(weights[0][j][kinds[i + s] if 0 <= i + s < len(words) else 0] for j, s in enumerate(lm.STEPS))
        before = 0
        for j, digit in enumerate(digits):
            scores = np.tanh(seen + weights[2 * j + 1][before]) @ weights[2 * j + 2] + known.shares[j][before]
            total += scores[digit] - math.log(np.exp(scores).sum())
            before = before * 16 + digit
        if not alone:
            total += math.log(max(counts[word], 1)) - known.endings[ending[word]]
    return total


def test_scores_equal_plain_python_over_a_vocabulary_beyond_the_common_words(spark):
    kinds = lm.COMMON + 3000
    texts = [" ".join(f"w{j % kinds}" for j in range(i, i + 1000)) for i in range(0, 2 * kinds + 2000, 1000)]
    texts += ["the cat " * 30, "Unheard-of w7 the CAT", "w52999 w1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = lm.train(docs)
    counts = Counter(w for t in texts for w in re.findall(r"[0-9a-z]+", t.lower()))
    got = {r.row.doc_id: r.log_likelihood for r in lm.score(docs, model).collect()}
    beyond = set(counts) - {w for w in counts if next(word_chunks(pa.array([w]))).hashes[0] in model.known.words}
    assert len(beyond) > 2000
    for i in (0, 52, len(texts) - 3, len(texts) - 2, len(texts) - 1):
        assert got[i] == pytest.approx(plain_score(model.known, counts, texts[i]), rel=1e-4)


def test_slopes_equal_small_differences():
    rng = np.random.default_rng(4)
    shares = [np.zeros((lm.DIGITS**i, lm.DIGITS)) for i in range(lm.LENGTH)]
    weights = [rng.normal(0, 0.3, s) for s in lm._SHAPES]
    known = lm.Known(*[np.zeros(0)] * 4, shares, weights)
    near, codes = [rng.integers(0, 5, 40) for _ in lm.STEPS], rng.integers(0, 300, 40)

    def loss():
        return -sum(logs[digit, np.arange(40)].mean() for _, digit, logs, _ in lm.predict(known, near, codes))

    found = lm.slopes(known, near, codes)
    for weight, slope, place in zip(weights, found, [(1, 3, 2), (0, 4), (5, 1), (0, 7), (3, 9), (2, 7), (6, 3)], strict=True):
        weight[place] += 1e-4
        above = loss()
        weight[place] -= 2e-4
        assert slope[place] == pytest.approx((above - loss()) / 2e-4, rel=1e-2, abs=1e-6)
        weight[place] += 1e-4


def test_order_of_words_matters_in_real_texts(spark, data_root):
    """Documents score higher than the same words in another order."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("length(text) > 200")
    model = lm.train(docs)
    mixed = docs.selectExpr("doc_id", "array_join(shuffle(split(text, ' '), 5), ' ') as text")
    both = [{r.row.doc_id: r.log_likelihood for r in lm.score(d, model, ["doc_id"]).collect()} for d in (docs, mixed)]
    above = np.mean([both[0][i] > both[1][i] for i in both[0]])
    print("documents above their shuffled form", above)
    assert above > 0.9


def test_odd_texts(spark):
    texts = [None, "", "--", "one", "unheard of", "the cat " * 40000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as n_words", "2 as id")
    got = {r.row.doc_id: (r.n_words, r.log_likelihood) for r in lm.score(docs, lm.train(docs)).collect()}
    assert [got[i] for i in range(3)] == [(0, 0.0)] * 3
    assert got[3][0] == 1 and got[5][0] == 80000 and all(math.isfinite(v) for _, v in got.values())
    twice = docs.union(docs)
    assert lm.score(twice, lm.train(twice)).count() == 12


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = lm.train(empty)
    assert lm.score(empty, model).count() == 0
    new = spark.createDataFrame([(1, "never seen")], "doc_id long, text string")
    assert math.isfinite(lm.score(new, model).first().log_likelihood)
