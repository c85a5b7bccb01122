"""How far sessions walk along a target flow of pages.

A session's place in the flow after some actions depends only on its place before them.  So
each hour of a session is reduced to a small table, the place reached from every possible
place before, and these tables are applied one after another.  A session with a large share
of all rows is thereby spread over its hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.exprs import action_ts, half_up_ratio
from loglens.plans.clickstream import DEFAULTS, adjacent_pages, in_date_range
from loglens.sources.tables import read_table


def flow_progress(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Per session: the day of its first action, views of the flow's first page, and how many
    steps of the flow it ``reached`` in order, other pages between them allowed."""
    ts, page = action_ts("action_time"), F.col("page_id")
    pages = F.array(*[F.lit(int(p)).cast("long") for p in flow])
    hours = actions.select("session_id", "page_id", ts.alias("ts")).groupBy("session_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.min("ts").alias("start"),
        F.count_if(page == int(flow[0])).alias("views"),
        F.array_sort(F.collect_list(F.when(page.isin([int(p) for p in flow]), F.struct("ts", "page_id")))).alias("visits"),
    )

    def walk(place):
        return F.aggregate("visits", place, lambda at, v: F.when(F.get(pages, at) == v["page_id"], at + 1).otherwise(at))

    after = F.transform(F.sequence(F.lit(0), F.lit(len(flow))), walk)
    tables = hours.select("session_id", "start", "views", F.struct("hour", after.alias("after")).alias("table"))
    sessions = tables.groupBy("session_id").agg(
        F.to_date(F.min("start")).alias("day"), F.sum("views").alias("views"), F.array_sort(F.collect_list("table")).alias("tables")
    )
    reached = F.aggregate("tables", F.lit(0), lambda at, t: F.get(t["after"], at))
    return sessions.select("session_id", "day", "views", reached.alias("reached"))


def flow_funnel(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Per day and step of ``flow``: sessions that reach it, and the step's transitions."""
    steps = list(zip(flow, flow[1:]))
    pairs = adjacent_pages(actions).groupBy("session_id").agg(
        *[F.count_if((F.col("from_page") == a) & (F.col("to_page") == b)).alias(f"pair{i}") for i, (a, b) in enumerate(steps, 1)]
    )
    days = flow_progress(actions, flow).join(pairs, "session_id", "left").groupBy("day").agg(
        F.sum("views").alias("pair0"),
        *[F.coalesce(F.sum(f"pair{i}"), F.lit(0)).alias(f"pair{i}") for i in range(1, len(flow))],
        *[F.count_if(F.col("reached") > i).alias(f"reached{i}") for i in range(len(flow))],
    )
    rows = [
        F.struct(
            F.lit(i + 1).alias("step"),
            F.lit(int(page)).cast("long").alias("page"),
            F.col(f"reached{i}").alias("sessions"),
            half_up_ratio(f"reached{i}", "reached0").alias("reach_rate"),
            (F.col(f"pair{i}") if i else F.lit(None).cast("long")).alias("transitions"),
            (half_up_ratio(f"pair{i}", f"pair{i - 1}") if i else F.lit(None).cast("double")).alias("transition_rate"),
        )
        for i, page in enumerate(flow)
    ]
    return days.select("day", F.inline(F.array(*rows)))


def page_flow_funnel(
    spark: SparkSession,
    data_dir: str,
    start_date: str | None = DEFAULTS.start_date,
    end_date: str | None = DEFAULTS.end_date,
    flow: Sequence[int] = DEFAULTS.flow,
) -> DataFrame:
    """Per day, how many sessions walk the page flow in order, next to single-step rates."""
    return flow_funnel(in_date_range(read_table(spark, data_dir, "user_actions"), start_date, end_date), flow)


def _funnel_sql(flow: Sequence[int]) -> str:
    """The funnel in DuckDB SQL, used by the tests: one join per step of the flow."""
    ctes, reached, rows = [], [], []
    for i, page in enumerate(flow):
        before = f"JOIN r{i - 1} r ON a.session_id = r.session_id AND a.pos > r.pos" if i else ""
        ctes.append(f"r{i} AS (SELECT a.session_id, min(a.pos) AS pos FROM a {before} WHERE a.page_id = {page} GROUP BY 1)")
        reached.append(f"SELECT session_id, {i} AS i FROM r{i}")
        pair = f"count(*) FILTER (WHERE prev = {flow[i - 1]} AND page_id = {page})" if i else f"count(*) FILTER (WHERE page_id = {page})"
        rows.append(f"SELECT day, {i} AS i, {page} AS page, {pair} AS n FROM a JOIN d USING (session_id) GROUP BY day")
    return f"""
WITH t AS (SELECT session_id, page_id, strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM user_actions
           WHERE date BETWEEN '{DEFAULTS.start_date}' AND '{DEFAULTS.end_date}'),
a AS (SELECT *, row_number() OVER w AS pos, lag(page_id) OVER w AS prev FROM t WINDOW w AS (PARTITION BY session_id ORDER BY ts, page_id)),
d AS (SELECT session_id, CAST(min(ts) AS DATE) AS day FROM a GROUP BY 1),
{", ".join(ctes)},
s AS (SELECT day, i, count(*) AS sessions FROM ({" UNION ALL ".join(reached)}) JOIN d USING (session_id) GROUP BY ALL),
p AS ({" UNION ALL ".join(rows)}),
j AS (SELECT p.*, coalesce(sessions, 0) AS sessions, lag(n) OVER (PARTITION BY p.day ORDER BY p.i) AS divisor,
             coalesce(first_value(sessions) OVER (PARTITION BY p.day ORDER BY p.i), 0) AS entered
      FROM p LEFT JOIN s ON s.day = p.day AND s.i = p.i)
SELECT day, i + 1 AS step, page, sessions, CASE WHEN entered > 0 THEN (200 * sessions + entered) // (2 * entered) / 100 END AS reach_rate,
       CASE WHEN i > 0 THEN n END AS transitions,
       CASE WHEN i > 0 AND divisor > 0 THEN (200 * n + divisor) // (2 * divisor) / 100 END AS transition_rate
FROM j
"""


PAGE_FLOW_FUNNEL_SQL = _funnel_sql(DEFAULTS.flow)
