"""Repaired extracts publish as a star, and need no second repair."""

from __future__ import annotations

import pytest

from starloom.plans import repair
from starloom.plans.star import read_lending_sources
from tests.support import data_dir


def test_loans_are_not_shuffled_to_repoint_them(spark):
    repaired = repair.repair_tables(read_lending_sources(spark, data_dir("sf0.001")))
    plan = repaired.tables["transactions"]._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
