"""Tables are shuffled into more partitions as they grow, not into larger ones."""

import pytest
from pyspark.sql import functions as F

from starloom.operators import partitions
from starloom.plans import model, reports, star
from tests.support import data_dir


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)


def _loans(spark):
    """500 loans, each held twice."""
    n = F.col("id") % 500
    return spark.range(1000).select(
        n.alias("transaction_id"), (n % 40).alias("patron_id"), F.concat(F.lit("B"), n % 30).alias("book_id"),
        F.date_add(F.lit("2020-01-01").cast("date"), (n % 90).cast("int")).alias("transaction_date"),
        F.lit(1).alias("transaction_type"), F.lit(1).cast("decimal(18,2)").alias("costs"), n.alias("duration"), (n % 7).alias("library_id"),
    )


def test_a_table_that_fits_one_task_stays_in_one_partition(spark):
    assert partitions.partitions_for(_loans(spark)) == 1


def test_distinct_loans_spread_with_their_number(spark, small_tasks):
    loans = star.loans_together(_loans(spark), ("patron_id",))
    assert loans.count() == 500
    assert loans.rdd.getNumPartitions() == 100


@pytest.mark.parametrize("report", [reports.patron_visits, reports.library_daily_peak])
def test_reports_per_day_spread_with_the_loans(spark, small_tasks, tmp_path, report):
    _loans(spark).write.parquet(f"{tmp_path}/transactions.parquet")
    rows = report(spark, str(tmp_path))
    assert "REPARTITION_BY_NUM" in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == (40 if report is reports.patron_visits else 7)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohorts_resolve_the_loans_once_and_never_sort_them(spark, small_tasks):
    plan = _plan(reports.patron_cohort_retention(spark, data_dir("sf0.001")))
    assert plan.count("ReadSchema: struct<transaction_id:bigint") == 1
    assert "REPARTITION_BY_NUM" in plan
    assert plan.count("ShuffledHashJoin") == 2  # with books and with patrons


def test_the_latest_day_comes_from_the_last_loans_of_patrons(spark):
    assert "transaction_id" not in _plan(reports.inactive_patrons(spark, data_dir("sf0.001")))
