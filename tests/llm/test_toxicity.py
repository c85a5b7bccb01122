import os

from pyspark.sql import functions as F

from loglens.llm.toxicity import grade, train


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    tested = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    model = train(docs, labels.where(~tested))
    found = grade(docs.join(labels.where(tested), "doc_id"), model).select("row.toxic", F.col("toxic").alias("said")).collect()
    hits = sum(r.said and r.toxic == 1 for r in found)
    # One label in forty or so contradicts its text, which bounds what can be reached here.
    assert hits >= 0.75 * sum(r.toxic == 1 for r in found)
    assert hits >= 0.7 * sum(r.said for r in found)


def test_odd_rows(spark):
    # Invented words stand for insults in this made-up sample.
    rows = [(i, f"word{i} plain text " + ("gnarf " * (i % 3) + "blorg" if i % 4 == 0 else "here"), int(i % 4 == 0)) for i in range(200)]
    rows += [(900, None, 1), (901, "x", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    texts = [None, "", "plain text here", "you BLORG gnarf", "plain " * 50000 + "blorg"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as severity")
    found = {r.row.doc_id: r for r in grade(docs, model).collect()}
    assert [found[i].toxic for i in range(5)] == [False, False, False, True, True]
    assert all(0 <= r.severity <= 2 for r in found.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert not grade(docs, train(docs, labels)).first().toxic
    assert grade(docs.limit(0), train(docs, labels)).count() == 0
