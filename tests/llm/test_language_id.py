import os

from loglens.llm.language_id import document_languages, identify, train


def test_held_out_accuracy(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "lang")
    found = document_languages(spark, sf_small)
    assert found.count() == docs.count()
    tested = found.where("held_out").join(docs, "doc_id").collect()
    assert len(tested) > 100
    assert sum(r.lang == r.lang_pred for r in tested) >= 0.98 * len(tested)
    assert all(0 <= r.score <= 1 for r in tested)


def test_odd_texts_and_backoff(spark):
    rows = [("en", "the house and the garden"), ("de", "das haus und der garten über"), (None, "x"), ("de", None)] * 3
    model = train(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["de", "en"]
    texts = [None, "", "12 -- 3", "€ – 5", "the garden", "THE", "übergarten", "ы", "das " * 30000, "the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'q' as score")
    got = {r.row.doc_id: r.lang_pred for r in identify(docs, model).collect()}
    assert [got[i] for i in range(4)] == ["und"] * 4
    assert [got[i] for i in (4, 5, 6, 8, 9)] == ["en", "en", "de", "de", "en"]
    assert got[7] in ("de", "en")


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    model = train(empty)
    assert identify(empty, model).count() == 0
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert identify(docs, model).first().lang_pred == "und"
