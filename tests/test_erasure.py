"""Deleted patrons leave the tables; reports by time and place stay the same."""

from __future__ import annotations

import pytest

from starloom.plans import erasure, reports
from starloom.plans.model import AUTHORS, BOOKS, LIBRARY, LOCATIONS
from starloom.session import scratch_dir
from starloom.sources.extracts import read_sources
from starloom.sources.store import TableStore
from tests.support import assert_matches_sql, data_dir, duck_for, normalise


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erased_patrons_are_gone_and_reports_stay(spark, scale):
    folder = data_dir(scale)
    tables = read_sources(spark, folder, (LOCATIONS, *erasure.CLEANED))
    store = TableStore(spark, scratch_dir(spark, "erasure-test"))
    report = erasure.erase_patrons(tables, store)
    assert_matches_sql(report, duck_for(folder), erasure.PATRON_ERASURE_SQL)

    erased = erasure.deleted_patrons(tables["patron_feed"])
    assert erased.count() > 0
    cleaned = {spec.name: store.read(spec.name) for spec in erasure.CLEANED}
    for name, table in cleaned.items():
        assert table.columns == tables[name].columns
        assert table.join(erased, "patron_id", "left_semi").count() == 0

    again = erasure.erase_patrons({**cleaned, "locations": tables["locations"]}, TableStore(spark, scratch_dir(spark, "erasure-test")))
    assert all(r.rows_removed == r.rows_added == r.rows_repointed == r.rows_cleared == 0 for r in again.collect())

    target = scratch_dir(spark, "erasure-test")
    for name, table in {**read_sources(spark, folder, (LOCATIONS, LIBRARY, AUTHORS, BOOKS)), **cleaned}.items():
        table.write.parquet(f"{target}/{name}.parquet")
    for query in (reports.star_summary, reports.loans_by_month_state):
        assert normalise(map(tuple, query(spark, target).collect())) == normalise(map(tuple, query(spark, folder).collect()))
