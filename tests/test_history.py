"""Patron versions and the loans that refer to them."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.plans import history
from starloom.plans.model import PATRON_FEED
from tests.support import assert_matches_sql, data_dir, duck_for

PLACES = [(1, "Graz", "Styria"), (2, "Linz", "Upper Austria"), (3, None, None)]


def _history(spark, patrons, changes):
    """Versions as tuples without ids; changes are (seq, day, hour, op, patron, name, location)."""
    rows = [(seq, dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc), op, patron, name, None, None, place) for seq, day, hour, op, patron, name, place in changes]
    feed = spark.createDataFrame(rows, PATRON_FEED.ddl)
    base = spark.createDataFrame(patrons, "patron_id bigint, last_name string, location_id bigint")
    built = history.build_patron_history(base, spark.createDataFrame(PLACES, "location_id bigint, city string, state string"), feed)
    rows = built.orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, len(rows) + 1))
    return built, [(r.patron_id, r.last_name, r.city, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows]


def test_versions_follow_the_state_at_the_end_of_each_day(spark):
    changes = [
        (1, 5, 9, "U", 1, "May", 2),  # moves, and back on the same day
        (2, 5, 10, "u ", 1, "May", 1),
        (3, 8, 23, "U", 1, "May", 2),
        (4, 9, 1, "U", 1, "May", 2),  # delivered again
        (5, 12, 1, "D", 1, None, None),
        (6, 15, 1, "I", 1, "May", 2),
        (7, 6, 1, "I", 2, "Orr", 3),  # a place without city and state
        (8, 7, 1, "U", 2, "Orr", 99),  # a place that doesn't exist
        (9, 7, 2, "x", 2, "Orr", 1),  # no such change
        (10, 9, 1, "D", 4, None, None),
    ]
    _, rows = _history(spark, [(1, "May", 1), (3, "Poe", 9), (4, "Ray", 2)], changes)
    assert rows == [
        (1, "May", "Graz", None, 7), (1, "May", "Linz", 8, 11), (1, "May", "Linz", 15, None),
        (2, "Orr", None, 6, 6), (4, "Ray", "Linz", None, 8),
    ]


def test_loans_take_the_version_of_their_day(spark):
    built, _ = _history(spark, [(1, "May", 1)], [(1, 5, 9, "U", 1, "Day", 2), (2, 9, 1, "D", 1, None, None)])
    days = {1: 4, 2: 5, 3: 8, 4: 9}
    loans = [(i, 1, dt.date(2026, 1, day)) for i, day in days.items()] + [(5, None, dt.date(2026, 1, 4)), (6, 7, dt.date(2026, 1, 4))]
    found = history.attach_versions(spark.createDataFrame(loans, "transaction_id bigint, patron_id bigint, transaction_date date"), built)
    assert {r.transaction_id: r.last_name for r in found.collect()} == {1: "May", 2: "Day", 3: "Day", 4: None, 5: None, 6: None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_a_day_by_day_version(spark, scale):
    folder = data_dir(scale)
    assert_matches_sql(history.patron_history(spark, folder).drop("id"), duck_for(folder), history.PATRON_HISTORY_SQL)
    assert_matches_sql(history.fact_lend_versioned(spark, folder).drop("patron_version"), duck_for(folder), history.FACT_LEND_VERSIONED_SQL)
