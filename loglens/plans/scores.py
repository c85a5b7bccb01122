"""Score ETL: flatten each score message into one row per data element, stamped
with its time and the area of its country from a small, refreshed lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.exprs import json_string, json_type
from loglens.operators.lookup import lookup
from loglens.sources.tables import read_table
from loglens.sources.topics import with_json


def country_areas(area_countries: DataFrame) -> DataFrame:
    """Invert ``area -> countries``: one area per code, the smallest name when listed twice."""
    codes = area_countries.select("area", F.explode(F.split(F.col("countries"), ",")).alias("code"))
    return codes.select("area", F.trim("code").alias("code")).groupBy("code").agg(F.min("area").alias("area"))


def score_elements(records: DataFrame) -> DataFrame:
    """One row per element of a message's ``data`` array, in array order from 0."""
    j = with_json(records).where(F.col("is_obj"))
    doc = F.col("doc")
    data = F.try_variant_get(doc, "$.data", "array<variant>")
    exploded = j.select(
        "topic_partition",
        "msg_offset",
        json_string(doc, "$.dt").alias("dt"),
        json_string(doc, "$.countryCode").alias("country_code"),
        F.posexplode(data).alias("element_index", "e"),
    )
    e = F.col("e")
    return exploded.select(
        "topic_partition",
        "msg_offset",
        F.col("element_index").cast("int"),
        "dt",
        "country_code",
        json_string(e, "$.type").alias("type"),
        F.when(json_type(e, "$.score") != "BOOLEAN", F.try_variant_get(e, "$.score", "double")).alias("score"),
        json_string(e, "$.level").alias("level"),
    )


def enrich_scores(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Score elements with the area of their country (null when the code is unknown)."""
    elements = score_elements(records)
    dim = areas.select(F.col("code").alias("country_code"), "area")
    joined = lookup(elements, dim, "country_code", "left")
    return joined.select("topic_partition", "msg_offset", "element_index", "dt", "country_code", "area", "type", "score", "level")


def country_score_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened score elements stamped with time and area."""
    records = read_table(spark, data_dir, "score_records")
    return enrich_scores(records, country_areas(read_table(spark, data_dir, "area_countries")))


# the same results in DuckDB SQL, used by the tests

COUNTRY_SCORE_ENRICH_SQL = """
WITH r0 AS (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS j FROM score_records),
r AS (SELECT * FROM r0 WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY'),
x AS (SELECT topic_partition, msg_offset, json_extract_string(j, '$.dt') AS dt,
             json_extract_string(j, '$.countryCode') AS country_code, json_extract(j, '$.data') AS data,
             unnest(range(CAST(json_array_length(json_extract(j, '$.data')) AS BIGINT))) AS i FROM r),
e AS (SELECT *, json_extract(data, '$[' || i || ']') AS el FROM x),
lk AS (SELECT trim(code) AS code, min(area) AS area FROM
         (SELECT area, unnest(string_split(countries, ',')) AS code FROM area_countries) GROUP BY 1)
SELECT topic_partition, msg_offset, CAST(i AS INTEGER) AS element_index, dt, country_code, lk.area,
       json_extract_string(el, '$.type') AS type,
       TRY_CAST(json_extract_string(el, '$.score') AS DOUBLE) AS score,
       json_extract_string(el, '$.level') AS level
FROM e LEFT JOIN lk ON lk.code = e.country_code
"""
