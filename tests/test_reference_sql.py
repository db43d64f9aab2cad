"""Every query with reference SQL returns exactly that SQL's rows (run by DuckDB over
the same extracts), on a small scale and on tables with nulls and repeated keys."""

from __future__ import annotations

import pytest

from starloom.plans import checks, dimensional, feed, profile, reports, restatement
from starloom.streaming import loans as streams
from tests.support import assert_matches_sql, data_dir, duck_for

PAIRS = [
    (dimensional.dim_book, dimensional.DIM_BOOK_SQL),
    (dimensional.dim_time, dimensional.DIM_TIME_SQL),
    (dimensional.patron_stage, dimensional.PATRON_STAGE_SQL),
    (dimensional.dim_library, dimensional.DIM_LIBRARY_SQL),
    (dimensional.patron_key_map, dimensional.PATRON_KEY_MAP_SQL),
    (dimensional.library_key_map, dimensional.LIBRARY_KEY_MAP_SQL),
    (dimensional.fact_lend, dimensional.FACT_LEND_SQL),
    (dimensional.check_fact_grain, dimensional.CHECK_FACT_GRAIN_SQL),
    (dimensional.lookup_time_key, dimensional.LOOKUP_TIME_KEY_SQL),
    (dimensional.lookup_patron_key, dimensional.LOOKUP_PATRON_KEY_SQL),
    (dimensional.unresolved_loans, dimensional.UNRESOLVED_LOANS_SQL),
    (dimensional.fact_reconciliation, dimensional.FACT_RECONCILIATION_SQL),
    (dimensional.namesake_merges, dimensional.NAMESAKE_MERGES_SQL),
    (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    (checks.check_primary_key, checks.CHECK_PRIMARY_KEY_SQL),
    (checks.check_unique, checks.CHECK_UNIQUE_SQL),
    (checks.check_foreign_key, checks.CHECK_FOREIGN_KEY_SQL),
    (checks.check_predicate, checks.CHECK_PREDICATE_SQL),
    (checks.check_max_length, checks.CHECK_MAX_LENGTH_SQL),
    (checks.row_counts, checks.ROW_COUNTS_SQL),
    (reports.star_summary, reports.STAR_SUMMARY_SQL),
    (reports.loans_by_month_state, reports.LOANS_BY_MONTH_STATE_SQL),
    (reports.costs_by_quarter_state, reports.COSTS_BY_QUARTER_STATE_SQL),
    (reports.loans_rollup, reports.LOANS_ROLLUP_SQL),
    (reports.top_books_per_year, reports.TOP_BOOKS_PER_YEAR_SQL),
    (reports.top_authors_by_loans, reports.TOP_AUTHORS_BY_LOANS_SQL),
    (reports.library_rank_in_state, reports.LIBRARY_RANK_IN_STATE_SQL),
    (reports.library_monthly_running_totals, reports.LIBRARY_MONTHLY_RUNNING_TOTALS_SQL),
    (reports.library_yoy_growth, reports.LIBRARY_YOY_GROWTH_SQL),
    (reports.patron_activity, reports.PATRON_ACTIVITY_SQL),
    (reports.inactive_patrons, reports.INACTIVE_PATRONS_SQL),
    (reports.patron_cohort_retention, reports.PATRON_COHORT_RETENTION_SQL),
    (reports.duration_median_by_library, reports.DURATION_MEDIAN_BY_LIBRARY_SQL),
    (reports.rating_band_usage, reports.RATING_BAND_USAGE_SQL),
    (reports.cross_city_patrons, reports.CROSS_CITY_PATRONS_SQL),
    (reports.book_reloan_interval, reports.BOOK_RELOAN_INTERVAL_SQL),
    (reports.books_never_lent, reports.BOOKS_NEVER_LENT_SQL),
    (reports.library_daily_peak, reports.LIBRARY_DAILY_PEAK_SQL),
    (reports.loan_type_mix_by_library, reports.LOAN_TYPE_MIX_BY_LIBRARY_SQL),
    (reports.weekday_profile, reports.WEEKDAY_PROFILE_SQL),
    (reports.open_loans_by_library, reports.OPEN_LOANS_BY_LIBRARY_SQL),
    (reports.costs_outliers, reports.COSTS_OUTLIERS_SQL),
    (reports.author_birth_decade_loans, reports.AUTHOR_BIRTH_DECADE_LOANS_SQL),
    (reports.patron_visits, reports.PATRON_VISITS_SQL),
    (feed.parse_dates, feed.PARSE_DATES_SQL),
    (feed.transactions_upsert, feed.TRANSACTIONS_UPSERT_SQL),
    (feed.loans_as_of, feed.LOANS_AS_OF_SQL),
    (feed.feed_change_history, feed.FEED_CHANGE_HISTORY_SQL),
    (feed.loan_feed_ingest, feed.LOAN_FEED_INGEST_SQL),
    (streams.stream_late_feed_report, streams.STREAM_LATE_FEED_REPORT_SQL),
    (feed.feed_quarantine_summary, feed.FEED_QUARANTINE_SUMMARY_SQL),
    (restatement.loan_restatement, restatement.LOAN_RESTATEMENT_SQL),
    (profile.source_profile, profile.SOURCE_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_matches_sql(query(spark, folder), duck_for(folder), sql)
