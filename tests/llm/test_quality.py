import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from loglens.llm import quality


def test_word_sums_equal_counting_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(quality, "_STEP", 5)
    texts = ["the red fox, the red the!! a", "a", "", None, "fox fox fox fox " * 9, "é|é | b"] * 3
    plus, minus = quality.index_places()
    expected = defaultdict(lambda: np.zeros(quality.SIZE, int))
    for text in texts:
        slots = [int(s) for _, found in quality.tokens(pa.array([text], pa.string())) for s in found]
        for i, own in enumerate(slots):
            for j in (i - 2, i - 1, i + 1, i + 2):
                if 0 <= j < len(slots):
                    expected[own][plus[slots[j]]] += 1
                    expected[own][minus[slots[j]]] -= 1
    found = quality.word_sums(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    assert set(np.flatnonzero(found.any(axis=1))) <= set(expected)
    assert all((found[slot] == sums).all() for slot, sums in expected.items())


def test_pooling_in_pieces_changes_nothing(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(quality.SLOTS, quality.SIZE)).astype(np.float32)
    texts = pa.array(["", "a b c", None, "x, y!! z " * 50, "one"])
    whole = quality.pool(vectors, texts)
    monkeypatch.setattr(quality, "_STEP", 7)
    assert np.allclose(quality.pool(vectors, texts), whole)
    assert not whole[[0, 2]].any()
    slots = [s for _, found in quality.tokens(pa.array(["a b c"])) for s in found]
    assert np.allclose(whole[1][: quality.SIZE], vectors[slots].mean(axis=0), atol=1e-6)


def test_held_out_documents(spark, data_root):
    """Scores of unseen documents tell good from bad, and are as high as they are right."""
    folder = os.path.join(data_root, "sf0.1")
    scores = quality.document_quality(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("quality is not null")
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").toPandas()
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    above = (good[:, None] > bad).mean()
    print("auc", above, "right", (rows.predicted == rows.quality).mean(), "sure", rows.score.mean(), rows.quality.mean())
    assert above > 0.95
    assert (rows.predicted == rows.quality).mean() > 0.93
    assert abs(rows.score.mean() - rows.quality.mean()) < 0.04


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 0.5), (1, "a b", 0.5), (None, None, 1.0), (3, "x " * 2_000_000, 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (1, None), (3, 1)], "doc_id long, quality int")
    for given in (labels, labels.limit(0)):
        net = quality.train(docs, given, F.lit(True))
        found = quality.score(docs, net).select("row.doc_id", "score").collect()
        assert len(found) == 4 and all(0 <= r.score <= 1 for r in found)
    assert quality.score(docs.limit(0), quality.train(docs.limit(0), labels, F.lit(True))).count() == 0
