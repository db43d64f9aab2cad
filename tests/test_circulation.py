"""Items out at once, and forecasts of loans."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.plans import circulation
from starloom.plans.star import distinct_loans, read_lending_sources
from starloom.session import scratch_dir
from starloom.sources.store import TableStore
from tests.support import assert_matches_sql, data_dir, duck_for


def test_months_without_new_loans_still_have_items_out(spark):
    day = dt.date
    loans = [
        (7, day(2026, 1, 30), 40), (7, day(2026, 1, 31), 0), (7, day(2026, 1, 5), -1),
        (8, day(2026, 3, 2), None), (9, day(2026, 3, 3), 9999),
    ]
    frame = spark.createDataFrame(loans, "library_id bigint, transaction_date date, duration bigint")
    found = sorted(map(tuple, circulation.items_out(frame, day(2026, 3, 4)).collect()))
    assert found == [
        (7, 2026, 1, 3, 2, day(2026, 1, 31)), (7, 2026, 2, 28, 1, day(2026, 2, 1)), (7, 2026, 3, 4, 1, day(2026, 3, 1)),
        (8, 2026, 3, 3, 1, day(2026, 3, 2)), (9, 2026, 3, 2, 1, day(2026, 3, 3)),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_items_out_equal_a_count_per_day(spark, scale):
    folder = data_dir(scale)
    assert_matches_sql(circulation.library_items_out(spark, folder), duck_for(folder), circulation.LIBRARY_ITEMS_OUT_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_repeating_the_year_before(spark, scale):
    loans = distinct_loans(read_lending_sources(spark, data_dir(scale))["transactions"])
    store = TableStore(spark, scratch_dir(spark, "forecast-test"))
    rows = circulation.publish_forecast(loans, store).toPandas()
    table = loans.select("library_id", "transaction_date").toPandas()
    month = [12 * day.year + day.month - 1 for day in table.transaction_date]
    actual = table.groupby(["library_id", month]).size()
    last = max(month)
    libraries = {library for library, at in actual.index if at < last - 11}
    at = 12 * rows.year + rows.month - 1
    want = {(library, last + n, n < 1) for library in libraries for n in range(-11, 13)}
    assert set(zip(rows.library_id, at, rows.in_check, strict=True)) == want and len(rows) == len(want)
    assert (rows.forecast >= 0).all() and (rows.forecast < 1e9).all()
    check = rows.assign(at=at)[rows.in_check]
    true = [actual.get((library, month), 0) for library, month in zip(check.library_id, check["at"], strict=True)]
    before = [actual.get((library, month - 12), 0) for library, month in zip(check.library_id, check["at"], strict=True)]
    error, repeating = (check.forecast - true).abs().sum(), sum(abs(a - b) for a, b in zip(before, true, strict=True))
    assert error <= 0.9 * repeating
    assert store.last_info("library_loan_forecast") == pytest.approx({"error": error, "error_of_repeating": repeating})


def test_forecasts_learn_only_from_earlier_months(spark):
    monthly = spark.createDataFrame([(1, m, 10 + m % 12) for m in range(36)] + [(2, 40, 500)], "library_id bigint, month int, loans bigint")
    found = {r.month: r.forecast for r in circulation.forecast_year(monthly, 36).collect()}
    assert found.keys() == set(range(36, 48)) and all(abs(found[m] - 10 - m % 12) < 0.5 for m in found)
    nothing = spark.createDataFrame([], "library_id bigint, transaction_date date")
    assert circulation.publish_forecast(nothing, TableStore(spark, scratch_dir(spark, "forecast-test"))).count() == 0
