"""Single rules of the jobs, each with hand-written rows and results."""

import datetime as dt
import json
import os

import pytest

from loglens.functions.exprs import blank, integer_or_null, is_json_object, json_doc
from loglens.plans import  scores
from loglens.sources.files import recompress

MESSAGE = "topic_partition int, msg_offset long, arrival_ts timestamp, msg_value string"


def values(spark, texts, expression):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", expression.alias("v"))
    return [r.v for r in sorted(rows.collect(), key=lambda r: r.i)]


def test_integers_end_with_their_last_digit(spark):
    assert values(spark, ["7", "-7", "7\n", "7\r", " 7", "+7"], integer_or_null("t")) == [7, -7, None, None, None, None]


def test_blank_is_white_space_of_any_kind(spark):
    assert values(spark, [None, "", "\t", " \n", "a\t"], blank("t")) == [True, True, True, True, False]


def test_a_json_text_is_one_whole_value(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    texts = ['{"a":1}', ' {"a":1,"a":2} ', '{"a":1} tail', '{"a":1},{"b":2}', "[1]", "", None, "{", '{"a":1}]', '{"a":1}] tail']
    assert values(spark, texts, is_json_object(json_doc("t"))) == [True, True] + [False] * 8


def test_scores_are_numbers_or_quoted_numbers(spark):
    data = [{"type": "t", "score": s, "level": "A"} for s in (1.5, "2.5", True, "x", None)]
    text = json.dumps({"dt": "d", "countryCode": "US", "data": data})
    records = spark.createDataFrame([(0, 0, dt.datetime(2026, 3, 1), text)], MESSAGE)
    found = sorted(scores.score_elements(records).collect(), key=lambda r: r.element_index)
    assert [r.score for r in found] == [1.5, 2.5, None, None, None]


def test_recompressed_names_stay_text(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "007").write_text("a\n\nb\n")
    rows = recompress(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert [(r.file_name, r.line) for r in rows] == [("007", "a"), ("007", ""), ("007", "b")]
