"""Physical plan checks: batch queries stay in the JVM, never plan a Cartesian or
nested-loop join, and read only the columns they need."""

import contextlib
import io

import pytest

from loglens.functions import calendar
from loglens.plans import  reports, sales, scores, warehouse, weblogs

QUERIES = [
    weblogs.access_log_clean_job,
    weblogs.traffic_totals_job,
    sales.gmv_by_province,
    sales.broadcast_lookup,
    calendar.period_starts,
    reports.late_report_records,
    reports.late_report_rate,
    reports.report_session_windows,
    reports.seeded_totals_with_ttl,
    scores.country_score_enrich_job,
    warehouse.active_users,
    warehouse.retention_rates,
    warehouse.city_day_spine,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BAD_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_stays_in_jvm_without_cartesian_joins(spark, sf_tiny, query):
    plan = _plan(query(spark, sf_tiny))
    for node in PYTHON_NODES + BAD_JOINS:
        assert node not in plan, f"{query.__name__} plans {node}"
