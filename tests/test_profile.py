"""The column profile over a few rows, and how it spreads over tasks."""

import pytest

from starloom.operators import partitions
from starloom.plans.model import AUTHORS, LIBRARY
from starloom.plans.profile import profile

COLUMNS = ("column_name", "row_count", "null_count", "distinct_count", "top_count", "top_value", "min_value", "max_value", "min_length", "max_length")


def _library(spark):
    """Ids that are missing and repeated, an empty name, and names that differ in case or length."""
    rows = [(9, "Main", 1), (10, "main", None), (10, "", None), (None, "Main", None), (None, None, None), (11, "Zoë's", None)]
    return spark.createDataFrame(rows, LIBRARY.ddl)


@pytest.mark.parametrize("rows_per_task", [2, 500_000])
def test_missing_repeated_and_empty_values(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", rows_per_task)
    found = profile({"library": _library(spark)}, [LIBRARY])
    assert {tuple(r) for r in found.select(*COLUMNS).collect()} == {
        ("library_id", 6, 2, 3, 2, "10", "9", "11", None, None),
        ("name", 6, 1, 4, 2, "Main", "", "main", 0, 5),
        ("location_id", 6, 5, 1, 1, "1", "1", "1", None, None),
    }


def test_an_empty_table_has_a_row_per_column(spark):
    found = profile({"authors": spark.createDataFrame([], AUTHORS.ddl)}, [AUTHORS])
    assert {tuple(r) for r in found.select(*COLUMNS).collect()} == {(name, 0, 0, 0, 0, None, None, None, None, None) for name in AUTHORS.columns}


def test_values_are_not_sorted_and_keys_spread_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 2)
    plan = profile({"library": _library(spark)}, [LIBRARY])._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" not in plan
    assert plan.count("REPARTITION_BY_NUM") == 1
