import os

import corpus_pipeline


def test_stages_narrow_the_documents_and_encode_them(spark, sf_tiny):
    docs = spark.read.parquet(os.path.join(sf_tiny, "documents.parquet"))
    found = corpus_pipeline.run(spark, sf_tiny)
    assert {"doc_id", "n_tokens", "ids"} <= set(found.columns)
    ids = [r.doc_id for r in found.collect()]
    assert len(ids) == len(set(ids)) and set(ids) <= {r.doc_id for r in docs.collect()}
    assert 0.5 * docs.count() < len(ids) < docs.count()


def test_stages_keep_columns_and_take_odd_and_empty_tables(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd_dir).columns == docs.columns, name
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd_dir).count() == 0, name


def test_unlabelled_texts_stay(spark):
    rows = [(1, None, "plain words"), (2, None, "слова"), (3, None, "12 34 !"), (4, None, ""), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    kept = corpus_pipeline.keep_written_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
