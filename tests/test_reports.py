"""Reports over a few loans, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starloom.operators.stats import lower_median
from starloom.plans import dimensional, reports
from tests.seed import seed_rows, write_extracts
from tests.support import data_dir

D = dt.date


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The seed with four patrons from Enns: Huber borrows at home and elsewhere, Berger
    never, Gruber and Lang once, 365 and 364 days before the latest loan."""
    data = seed_rows()
    data["patrons"] += [(104, "Huber", "Eva", None, 1), (105, "Berger", "Max", None, 1), (106, "Gruber", "Ida", None, 1), (107, "Lang", "Tom", None, 1)]
    data["transactions"] += [
        (11, 104, "A1111", D(2019, 3, 1), 1, Decimal(4), 3, 1),
        (12, 104, "A1111", D(2019, 3, 2), 1, Decimal(4), 3, 2),
        (13, 106, "A3333", D(2018, 3, 2), 1, Decimal(0), 3, 3),
        (14, 107, "A3333", D(2018, 3, 3), 1, Decimal(0), 3, 3),
        (14, 107, "A3333", D(2018, 3, 3), 1, Decimal(0), 3, 3),  # delivered twice
    ]
    return write_extracts(spark, str(tmp_path_factory.mktemp("reports")), data)


def _rows(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_rollup_levels(spark, folder):
    rows = _rows(reports.loans_rollup(spark, folder))
    state = "Upper Austria"
    years = {(2015, 3, 16), (2016, 2, 11), (2018, 5, 17), (2019, 4, 24)}
    assert {r for r in rows if r[0] == 0} == {(0, None, None, None, 14, 68)}
    assert {r for r in rows if r[0] == 1} == {(1, year, None, None, loans, costs) for year, loans, costs in years}
    assert {r for r in rows if r[0] == 2} == {(2, year, state, None, loans, costs) for year, loans, costs in years}
    assert {r for r in rows if r[:2] == (3, 2019)} == {
        (3, 2019, state, "Stadtbibliothek", 1, 4), (3, 2019, state, "Schulbibliothek HTL", 2, 11), (3, 2019, state, "Pfarrbibliothek", 1, 9),
    }


def test_growth_after_a_gap_year_is_unknown(spark, folder):
    growth = reports.library_yoy_growth(spark, folder).where("library_name = 'Stadtbibliothek'")
    assert _rows(growth, "year", "loans", "prev_loans", "growth") == {(2015, 1, None, None), (2018, 2, None, None), (2019, 1, 2, -0.5)}


def test_cohorts(spark, folder):
    assert _rows(reports.patron_cohort_retention(spark, folder)) == {
        (2015, 0, 2, 2), (2015, 1, 1, 2), (2015, 3, 1, 2), (2015, 4, 1, 2),
        (2016, 0, 1, 1), (2016, 2, 1, 1), (2016, 3, 1, 1),
        (2018, 0, 3, 3), (2019, 0, 1, 1),
    }


def test_a_patron_is_inactive_from_the_365th_day(spark, folder):
    assert _rows(reports.inactive_patrons(spark, folder)) == {(105, None), (106, D(2018, 3, 2))}


def test_loans_outside_the_own_city(spark, folder):
    found = _rows(reports.cross_city_patrons(spark, folder), "last_name", "loans_elsewhere", "loans_total")
    assert found == {("Smith", 3, 3), ("Chen", 3, 3), ("Fernandez", 3, 3), ("Murphy", 1, 1), ("Huber", 1, 2)}


def test_ties_at_rank_ten_and_a_deviation_of_zero(spark, tmp_path):
    data = seed_rows()
    # Nine books with three loans, two with two, one with one.
    loans = {f"B{i:02d}": 3 if i < 9 else 2 if i < 11 else 1 for i in range(12)}
    data["books"] = [(book, f"Title {book}", 1, 5) for book in loans]
    lent = [book for book, times in loans.items() for _ in range(times)]
    # Library 1 mostly charges 5; in library 2 the median is 3 and the median deviation 1.
    costs = {0: (1, 9), 1: (2, 1), 2: (2, 2), 3: (2, 3), 4: (2, 4), 5: (2, 8), 6: (2, 100)}
    data["transactions"] = [
        (i, 100, book, D(2020, 1, 1), 1, Decimal(costs.get(i, (1, 5))[1]), 1, costs.get(i, (1, 5))[0]) for i, book in enumerate(lent)
    ]
    folder = write_extracts(spark, str(tmp_path / "ties"), data)
    top = _rows(reports.top_books_per_year(spark, folder), "title", "loans", "rank")
    assert top == {(f"Title {book}", n, 1 if n == 3 else 10) for book, n in loans.items() if n > 1}
    assert _rows(reports.costs_outliers(spark, folder)) == {(0, 1, 9, 5, 0), (6, 2, 100, 3, 1)}


@pytest.mark.parametrize("report", [
    reports.star_summary, reports.costs_by_quarter_state, reports.loans_rollup, reports.top_books_per_year, reports.patron_activity,
    reports.library_rank_in_state, reports.library_monthly_running_totals, reports.library_yoy_growth,
    reports.duration_median_by_library, dimensional.fact_lend, dimensional.fact_synthetic_key,
])
def test_copies_of_loans_are_removed_in_the_shuffle_of_a_join(spark, capsys, report):
    report(spark, data_dir("sf0.001")).explain()
    assert "hashpartitioning(transaction_id" not in capsys.readouterr().out


def test_lower_median_counts_rows_as_often_as_told(spark):
    rows = spark.createDataFrame([("a", 1, 1), ("a", 2, 1), ("a", 9, 3)], "g string, v int, n_times long")
    assert [tuple(r) for r in lower_median(rows, ["g"], "v", times="n_times").collect()] == [("a", 9, 5)]
