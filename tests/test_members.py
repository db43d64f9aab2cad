"""Dimensions that follow their feeds and keep their ids."""

from __future__ import annotations

import pytest

from starloom.plans import members
from starloom.plans.feed import read_feed, valid_changes
from starloom.plans.star import read_lending_sources
from starloom.session import scratch_dir
from starloom.sources.store import TableStore
from tests.support import assert_matches_sql, data_dir, duck_for

NAMES = [d.name for d in members.DIMENSIONS]

def _ids(store, names):
    """Source id -> id of every row, after checking that ids are distinct and positive."""
    found = {}
    for name in names:
        rows = store.read(name).collect()
        assert len({r.id for r in rows}) == len(rows) and min(r.id for r in rows) > 0
        key = "date" if name == "dim_time" else next(d.key for d in members.DIMENSIONS if d.name == name)
        found[name] = {r[key]: r.id for r in rows}
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refreshed_dimensions_keep_their_ids(spark, scale):
    folder = data_dir(scale)
    src, feeds = read_lending_sources(spark, folder), members.read_feeds(spark, folder)
    store = TableStore(spark, scratch_dir(spark, "members-test"))
    members.publish_members(src, store)
    before = _ids(store, NAMES)
    changes = members.refresh_members(src, feeds, store)
    assert_matches_sql(changes.drop("id"), duck_for(folder), members.DIMENSION_FEED_REFRESH_SQL)
    after = _ids(store, NAMES)
    rows = changes.collect()
    for name in NAMES:
        assert before[name].items() <= after[name].items()
        told = {r.source_id: r.id for r in rows if r.table_name == name}
        assert told.items() <= {str(k): v for k, v in after[name].items()}.items()
        added = {r.source_id for r in rows if r.table_name == name and r.change == "added"}
        assert {str(k) for k in after[name].keys() - before[name].keys()} == added
    assert members.refresh_members(src, feeds, store).count() == 0
    assert _ids(store, NAMES) == after


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_members_that_only_loans_name_are_added_once(spark, scale):
    folder = data_dir(scale)
    src, feeds = read_lending_sources(spark, folder), members.read_feeds(spark, folder)
    store = TableStore(spark, scratch_dir(spark, "members-test"))
    members.publish_members(src, store)
    names = [*NAMES, members.TIME]
    before = _ids(store, names)
    loans = valid_changes(read_feed(spark, folder)).where("op <> 'D'")
    added = members.extend_members(src, feeds, loans, store)
    assert_matches_sql(added.drop("id"), duck_for(folder), members.LOAN_FEED_DIMENSION_CHANGES_SQL)
    after = _ids(store, names)
    assert all(before[name].items() <= after[name].items() for name in names)
    assert sum(map(len, after.values())) - sum(map(len, before.values())) == added.count() > 0
    assert members.extend_members(src, feeds, loans, store).count() == 0
    assert _ids(store, names) == after
