"""Prepares a document table for training: five stages, each over all that the last one kept.

``run`` writes each stage's documents as Parquet under the shared checkpoint folder and
reads them again, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import bpe, decontamination, language_id, passages, simhash
from loglens.session import scratch_path
from loglens.sources.tables import read_table


def keep_written_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go.

    Without usable labels every text with a letter stays.
    """
    model = language_id.train(docs.where(~language_id.held_out()))
    if not model.languages:
        return language_id.with_letters(docs)
    found = language_id.identify(docs, model)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that stand in an earlier one."""
    return passages.drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats the benchmark table."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    found = bpe.encode_texts(docs, keep=["doc_id", "lang", "source"])
    return found.select("row.*", "n_tokens", "ids")


STAGES = [
    ("language", keep_written_language),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_copies),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
