"""Physical plans: no Python in the hot path, no Cartesian products, pushed filters."""

from __future__ import annotations

import datetime as dt

from starloom.plans import dimensional, feed, reports
from tests.support import data_dir

BAD_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_and_reports_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    for df in (dimensional.fact_lend(spark, folder), reports.star_summary(spark, folder), reports.patron_visits(spark, folder)):
        plan = _plan(df)
        assert not any(op in plan for op in BAD_OPERATORS), plan


def test_as_of_filter_reaches_the_scan(spark):
    df = feed.loans_as_of(spark, data_dir("sf0.001"), dt.datetime(2026, 1, 1))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(ingested_at), LessThanOrEqual(ingested_at" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(reports.open_loans_by_library(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<transaction_id:bigint" in plan
