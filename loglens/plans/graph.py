"""Shared friends: for every two people, the friends both of them list.

Edges are directed ``(person, friend)``.  Two people share a friend when both list it.  A friend
listed by n people yields n(n-1)/2 pairs, all of which belong in the output.  What is shuffled is one
row per edge, with the later people on the same friend's list as an array, so a pair takes one number
there and not a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LISTERS = 1000
"""People of one friend whose pairs a row makes; a popular friend is spread over several rows and tasks."""
PAIRS = 1 << 20
"""Pairs and friends that a task groups, about, so that it can sort them in memory."""


def common_friends(edges: DataFrame) -> DataFrame:
    """``person_a < person_b`` with the sorted distinct friends both list."""
    listed = edges.select("person", "friend").where("person is not null and friend is not null")
    # A set drops repeated edges where its list is made, which saves shuffling the edges for a distinct.
    lists = listed.groupBy("friend").agg(F.sort_array(F.collect_set("person")).alias("people")).where(F.size("people") > 1)
    n = F.size("people").cast("long")
    total, most = lists.agg(F.sum(n * (n - 1) / 2), F.max(n)).first()
    starts = F.sequence(F.lit(1), F.size("people"), F.lit(LISTERS))
    parts = lists.select("friend", "people", F.explode(starts).alias("start"))
    if (most or 0) > LISTERS:
        parts = parts.repartition("friend", "start")
    places = F.sequence("start", F.least(F.col("start") + LISTERS - 1, F.size("people")))
    rows = parts.select("friend", "people", F.explode(places).alias("place")).where(F.col("place") < F.size("people"))
    later = F.slice("people", F.col("place") + 1, F.size("people"))
    rows = rows.select(F.element_at("people", F.col("place")).alias("person_a"), "friend", later.alias("later"))
    pairs = rows.repartition(int(total or 0) // PAIRS + 1, "person_a").select("person_a", F.explode("later").alias("person_b"), "friend")
    # A friend's list names each person once, so a plain list already holds each friend once.
    return pairs.groupBy("person_a", "person_b").agg(F.array_sort(F.collect_list("friend")).alias("common_friends"))
