"""Golden outputs of the star on the seed, and the edge cases around it."""

from __future__ import annotations

import copy
import datetime as dt
from decimal import Decimal

import pytest

from starloom.plans import dimensional, reports
from tests.seed import seed_rows, write_extracts


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


@pytest.fixture(scope="module")
def seed_dir(spark, tmp_path_factory):
    return write_extracts(spark, str(tmp_path_factory.mktemp("seed")), seed_rows())


def variant(spark, tmp_path, change):
    data = copy.deepcopy(seed_rows())
    change(data)
    return write_extracts(spark, str(tmp_path / "variant"), data)


def test_dimensions_share_one_sequence(spark, seed_dir):
    books = rows(dimensional.dim_book(spark, seed_dir), "id")
    assert [b[0] for b in books] == [1, 2, 3, 4, 5]
    assert books[0] == (1, "Moby Dick", 10, "Melville")
    times = rows(dimensional.dim_time(spark, seed_dir), "id")
    assert [t[0] for t in times] == list(range(6, 16))
    assert times[0] == (6, 2015, 5, 15)
    patrons = rows(dimensional.dim_patron(spark, seed_dir), "id")
    assert patrons == [
        (16, "Smith", "Mytown", "MA"),
        (17, "Chen", "Mytown", "MA"),
        (18, "Fernandez", "Sometown", "NH"),
        (19, "Murphy", "Mytown", "MA"),
    ]
    libs = rows(dimensional.dim_library(spark, seed_dir), "id")
    assert libs == [
        (1, "Stadtbibliothek", "Enns", "Upper Austria", "4470"),
        (2, "Schulbibliothek HTL", "Leonding", "Upper Austria", "4060"),
        (3, "Pfarrbibliothek", "Enns", "Upper Austria", "4470"),
    ]


def test_key_maps_and_fact(spark, seed_dir):
    assert rows(dimensional.patron_key_map(spark, seed_dir), "id_alt") == [(100, 16), (101, 17), (102, 18), (103, 19)]
    assert rows(dimensional.library_key_map(spark, seed_dir), "id_alt") == [(1, 1), (2, 2), (3, 3)]
    fact = rows(dimensional.fact_lend(spark, seed_dir), "t")
    assert fact == [
        (6, 1, 1, 16, Decimal("6.00"), 20),
        (7, 2, 2, 16, Decimal("2.00"), 5),
        (8, 2, 3, 17, Decimal("8.00"), 8),
        (9, 3, 2, 17, Decimal("10.00"), 20),
        (10, 3, 3, 18, Decimal("1.00"), 1),
        (11, 2, 4, 19, Decimal("2.00"), 2),
        (12, 1, 4, 16, Decimal("10.00"), 31),
        (13, 1, 2, 18, Decimal("5.00"), 45),
        (14, 2, 5, 18, Decimal("7.00"), None),
        (15, 3, 2, 17, Decimal("9.00"), None),
    ]


def test_star_summary_golden(spark, seed_dir):
    got = rows(reports.star_summary(spark, seed_dir), "year", "library_name")
    assert got == [
        (2015, "Schulbibliothek HTL", 2, Decimal("10.00"), 13),
        (2015, "Stadtbibliothek", 1, Decimal("6.00"), 20),
        (2016, "Pfarrbibliothek", 2, Decimal("11.00"), 21),
        (2018, "Schulbibliothek HTL", 1, Decimal("2.00"), 2),
        (2018, "Stadtbibliothek", 2, Decimal("15.00"), 76),
        (2019, "Pfarrbibliothek", 1, Decimal("9.00"), None),
        (2019, "Schulbibliothek HTL", 1, Decimal("7.00"), None),
    ]


def test_lookups_on_seed(spark, seed_dir):
    assert sorted(r[1] for r in dimensional.lookup_time_key(spark, seed_dir).collect()) == list(range(6, 16))
    assert sorted(r[1] for r in dimensional.lookup_book_key(spark, seed_dir).collect()) == [1, 2, 2, 2, 2, 3, 3, 4, 4, 5]
    assert sorted(r[1] for r in dimensional.lookup_patron_key(spark, seed_dir).collect()) == [16, 16, 16, 17, 17, 17, 18, 18, 18, 19]


def test_repeated_day_is_one_time_row(spark, tmp_path):
    def change(d):
        first = d["transactions"][0]
        d["transactions"].append((11, 101) + first[2:])

    folder = variant(spark, tmp_path, change)
    assert dimensional.dim_time(spark, folder).count() == 10
    assert dimensional.fact_lend(spark, folder).count() == 11


def test_namesake_book_merges_and_lookup_fails(spark, tmp_path):
    def change(d):
        d["books"].append(("A6666", "Moby Dick", 1, 3))
        t = list(d["transactions"][0])
        t[2] = "A6666"
        d["transactions"][0] = tuple(t)

    folder = variant(spark, tmp_path, change)
    assert dimensional.dim_book(spark, folder).count() == 6
    assert min(r[0] for r in dimensional.dim_time(spark, folder).collect()) == 7
    fact = dimensional.fact_lend(spark, folder).collect()
    first_day = dimensional.dim_time(spark, folder).where("year = 2015 and month = 5").collect()[0][0]
    assert [r.book for r in fact if r.t == first_day] == [1]
    with pytest.raises(Exception, match="ambiguous"):
        dimensional.lookup_book_key(spark, folder).collect()


def test_namesake_patron_exact_stage_versus_merging_map(spark, tmp_path):
    def change(d):
        d["patrons"].append((104, "Smith", "John", None, 3))
        t = list(d["transactions"][0])
        t[1] = 104
        d["transactions"][0] = tuple(t)

    folder = variant(spark, tmp_path, change)
    looked = {r.transaction_id: r.dim_patron_id for r in dimensional.lookup_patron_key(spark, folder).collect()}
    assert looked[1] == 20
    mapped = dict(tuple(r) for r in dimensional.patron_key_map(spark, folder).collect())
    assert mapped[104] == 16


@pytest.mark.parametrize(
    "change,facts",
    [
        (lambda d: d["transactions"].__setitem__(0, (1, None) + d["transactions"][0][2:]), 9),
        (lambda d: d["books"].__setitem__(1, ("A2222", "Get Rich Really Fast", None, 1)), 6),
        (lambda d: d["patrons"].__setitem__(0, (100, "Smith", "Jane", "123 Main Street", None)), 7),
        (lambda d: d["library"].__setitem__(1, (2, "Schulbibliothek HTL", None)), 6),
    ],
)
def test_null_references_drop_loans(spark, tmp_path, change, facts):
    folder = variant(spark, tmp_path, change)
    assert dimensional.fact_lend(spark, folder).count() == facts
    assert dimensional.dim_time(spark, folder).count() == 10
    reconciled = {r.outcome: r.loans for r in dimensional.fact_reconciliation(spark, folder).collect()}
    assert sum(reconciled.values()) == 10 and reconciled["resolved"] == facts


def test_grain_collision_is_reported_and_synthetic_key_keeps_both(spark, tmp_path):
    def change(d):
        d["transactions"].append((11,) + d["transactions"][0][1:])

    folder = variant(spark, tmp_path, change)
    grain = rows(dimensional.check_fact_grain(spark, folder))
    assert grain == [(6, 1, 1, 16, 2)]
    keyed = dimensional.fact_synthetic_key(spark, folder).collect()
    assert len(keyed) == 11 and len({r.id for r in keyed}) == 11


def test_two_builds_are_identical(spark, seed_dir):
    a = rows(dimensional.fact_synthetic_key(spark, seed_dir), "id")
    b = rows(dimensional.fact_synthetic_key(spark, seed_dir), "id")
    assert a == b


def test_reports_on_seed(spark, seed_dir):
    top = rows(reports.top_authors_by_loans(spark, seed_dir), "rank", "author")
    assert top[0] == ("Scammer", 4, 1)
    assert rows(reports.rating_band_usage(spark, seed_dir), "band") == [
        ("1-3", 4, Decimal("26.00"), 70.0 / 3),
        ("4-6", 2, Decimal("12.00"), 16.5),
        ("9-10", 2, Decimal("13.00"), 20.0),
        ("unrated", 2, Decimal("9.00"), 4.5),
    ]
    visits = {r.patron_id: (r.loans, r.visits, r.longest_visit) for r in reports.patron_visits(spark, seed_dir).collect()}
    assert visits[100] == (3, 3, 1)
    assert reports.books_never_lent(spark, seed_dir).count() == 0
    peak = {r.library_id: (r.peak_day, r.peak_loans) for r in reports.library_daily_peak(spark, seed_dir).collect()}
    assert peak[1] == (dt.date(2015, 5, 15), 1)
