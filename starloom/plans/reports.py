"""Analytical reports over the lending star and over the loans.

Star reports group facts by dimension attributes. They read ``resolved_loans``: the
fact rows with the attributes of the dimension rows their keys name, built without
the surrogate ids (see ``starloom.plans.star.resolved_loans``). Groups compare text
exactly; a null attribute forms its own group. Loan reports read the distinct
transactions rows directly, dangling references included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.lookups import all_present, canonical_keys
from starloom.operators.partitions import partitions_for
from starloom.operators.stats import lower_median, rank_by_value
from starloom.plans.dimensional import STAR_TABLES_SQL
from starloom.plans.model import AUTHORS, BOOKS, TRANSACTIONS
from starloom.plans.star import (
    BOOK_MATCH,
    LOAN_KEYS_WITH_BOOK,
    PATRON_MATCH,
    book_rows,
    distinct_loans,
    library_attributes,
    loans_together,
    patron_rows,
    read_lending_sources,
    resolved_keys,
    resolved_loans,
)
from starloom.session import checkpoint_root
from starloom.sources.extracts import extract_path, read_table

LIBRARY = ("library_name", "lib_city", "lib_state", "lib_zip")
PATRON = ("last_name", "patron_city", "patron_state")


def _library_out() -> list[Column]:
    """The library attributes under their dimension names."""
    return [
        F.col("library_name"),
        F.col("lib_city").alias("city"),
        F.col("lib_state").alias("state"),
        F.col("lib_zip").alias("zip_code"),
    ]


def _patron_out() -> list[Column]:
    """The patron attributes under their dimension names."""
    return [F.col("last_name"), F.col("patron_city").alias("city"), F.col("patron_state").alias("state")]


def _facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolved_loans(read_lending_sources(spark, source_dir))


def _library_totals(spark: SparkSession, source_dir: str, *by: Column) -> DataFrame:
    """Fact rows per source library and ``by``, with the library's attributes: loans,
    costs, duration (sums) and free_loans. Reports add these up, since several source
    libraries can have equal attributes."""
    src = read_lending_sources(spark, source_dir)
    totals = resolved_keys(src, "patron_id", "book_id").groupBy("library_id", *by).agg(
        _count().alias("loans"),
        F.sum("costs").alias("costs"),
        F.sum("duration").alias("duration"),
        F.count(F.when(F.col("costs") == 0, F.lit(1))).alias("free_loans"),
    )
    return totals.join(library_attributes(src), "library_id")


def _year() -> Column:
    return F.year("transaction_date").alias("year")


def _month() -> Column:
    return F.month("transaction_date").alias("month")


def _loans(spark: SparkSession, source_dir: str, keys: tuple[str, ...] = ("transaction_id",)) -> DataFrame:
    return distinct_loans(read_table(spark, extract_path(source_dir, "transactions"), TRANSACTIONS), keys)


def _money_sum(col: str = "costs") -> Column:
    return F.sum(col).cast("decimal(28,2)")


def _count() -> Column:
    return F.count(F.lit(1))


# -- star reports -----------------------------------------------------------------


def star_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans, costs and duration per year and library name (libraries of equal name
    form one group wherever they are)."""
    return _library_totals(spark, source_dir, _year()).groupBy("year", "library_name").agg(
        F.sum("loans").alias("loans"),
        _money_sum().alias("total_costs"),
        F.sum("duration").cast("bigint").alias("total_duration"),
    )


def loans_by_month_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans and costs per month and patron state."""
    facts = _facts(spark, source_dir)
    return facts.groupBy("year", "month", F.col("patron_state").alias("state")).agg(
        _count().alias("loans"), _money_sum().alias("total_costs")
    )


def costs_by_quarter_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fees per calendar quarter and library state, with the count of free loans."""
    totals = _library_totals(spark, source_dir, _year(), F.quarter("transaction_date").alias("quarter"))
    return totals.groupBy("year", "quarter", F.col("lib_state").alias("state")).agg(
        F.sum("loans").alias("loans"), _money_sum().alias("total_costs"), F.sum("free_loans").alias("free_loans")
    )


def loans_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans and costs by (year, state, library name) with subtotals per (year, state),
    per year and the grand total; ``level`` is the number of grouping columns."""
    totals = _library_totals(spark, source_dir, _year()).select("year", F.col("lib_state").alias("state"), "library_name", "loans", "costs")
    rolled = totals.rollup("year", "state", "library_name").agg(
        F.sum("loans").alias("loans"), _money_sum().alias("total_costs"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "year", "state", "library_name", "loans", "total_costs")


def top_books_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most lent (title, author) books of each year, ties at the boundary kept."""
    src = read_lending_sources(spark, source_dir)
    per_book = resolved_keys(src, "patron_id", "library_id").groupBy("book_id", _year()).agg(_count().alias("loans"))
    books = book_rows(src["books"], src["authors"]).where(all_present(BOOK_MATCH))
    counts = per_book.join(books, "book_id").groupBy("year", "title", "author").agg(F.sum("loans").alias("loans"))
    return rank_by_value(counts, ["year"], "loans", max_rank=10)


def top_authors_by_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty author last names with most loans over all years, ties kept."""
    counts = _facts(spark, source_dir).groupBy("author").agg(_count().alias("loans"))
    return rank_by_value(counts, [], "loans", max_rank=20)


def library_rank_in_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of each library by loans among the libraries of its state, per year."""
    counts = _library_totals(spark, source_dir, _year()).groupBy("year", *LIBRARY).agg(F.sum("loans").alias("loans"))
    ranked = rank_by_value(counts, ["year", "lib_state"], "loans")
    return ranked.select(*_library_out(), "year", "loans", "rank")


def library_monthly_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly loans per library with the running total since its first month."""
    counts = _library_totals(spark, source_dir, _year(), _month()).groupBy(*LIBRARY, "year", "month").agg(F.sum("loans").alias("loans"))
    w = Window.partitionBy(*LIBRARY).orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(*_library_out(), "year", "month", "loans", F.sum("loans").over(w).alias("running_loans"))


def library_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly loans per library against the previous calendar year (a gap year gives
    no previous value)."""
    counts = _library_totals(spark, source_dir, _year()).groupBy(*LIBRARY, "year").agg(F.sum("loans").alias("loans"))
    w = Window.partitionBy(*LIBRARY).orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("loans").over(w))
    out = counts.select(*_library_out(), "year", "loans", prev.alias("prev_loans"))
    growth = (F.col("loans") - F.col("prev_loans")).cast("double") / F.col("prev_loans")
    return out.withColumn("growth", growth)


def patron_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patron (last name, city, state): loans, first and last loan day, costs and
    the number of distinct libraries used."""
    src = read_lending_sources(spark, source_dir)
    libraries, lib = _numbered(library_attributes(src), "library_id", LIBRARY, "lib")
    patrons = patron_rows(src["patrons"], src["locations"]).where(all_present(PATRON_MATCH))
    patrons, patron = _numbered(patrons, "patron_id", PATRON_MATCH, "patron")
    facts = resolved_keys(src, "book_id").join(libraries, "library_id").join(patrons, "patron_id")
    per_library = facts.groupBy("patron", "lib").agg(
        _count().alias("loans"),
        F.min("transaction_date").alias("first_loan"),
        F.max("transaction_date").alias("last_loan"),
        F.sum("costs").alias("costs"),
    )
    totals = per_library.groupBy("patron").agg(
        F.sum("loans").alias("loans"),
        F.min("first_loan").alias("first_loan"),
        F.max("last_loan").alias("last_loan"),
        _money_sum().alias("total_costs"),
        _count().alias("libraries"),
    )
    return totals.join(patron, "patron").select(*PATRON_MATCH, "loans", "first_loan", "last_loan", "total_costs", "libraries")


def _numbered(rows: DataFrame, key: str, attributes: tuple[str, ...], number: str) -> tuple[DataFrame, DataFrame]:
    """Rows with equal attributes as one number, their smallest key: a map from key to
    number, and the attributes of each number. Grouping by numbers moves no text."""
    smallest = canonical_keys(rows, attributes, key, number)
    return rows.join(smallest, list(attributes)).select(key, number), smallest


def inactive_patrons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mapped source patrons with no loan in the 365 days up to the latest loan day.

    A source patron shares the facts of every namesake that resolves to the same
    dimension id, i.e. of its (last name, city, state)."""
    checkpoint_root(spark)
    src = read_lending_sources(spark, source_dir)
    facts = resolved_loans(src)
    last = facts.groupBy(*PATRON).agg(F.max("transaction_date").alias("last_loan")).checkpoint()  # read twice
    latest_day = last.select(F.max("last_loan")).scalar()
    mapped = patron_rows(src["patrons"], src["locations"]).where(all_present(PATRON_MATCH)).select(
        "patron_id", "last_name", F.col("city").alias("patron_city"), F.col("state").alias("patron_state")
    )
    joined = mapped.join(last, list(PATRON), "left")
    active = F.col("last_loan") >= F.date_sub(latest_day, 364)
    return joined.where(F.col("last_loan").isNull() | ~active).select("patron_id", "last_loan")


def patron_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the patrons whose first loan fell in a year, how many borrow in each later
    year (years_after 0 is the whole cohort)."""
    active = _facts(spark, source_dir).select(*PATRON, "year").distinct()
    first = F.min("year").over(Window.partitionBy(*PATRON))  # over a patron's years, not loans
    per_year = active.withColumn("cohort_year", first).groupBy(
        "cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_after")
    ).agg(_count().alias("active_patrons"))
    # The whole cohort is active in its first year.
    size = F.max(F.when(F.col("years_after") == 0, F.col("active_patrons"))).over(Window.partitionBy("cohort_year"))
    return per_year.select(F.col("cohort_year").cast("int"), F.col("years_after").cast("int"), "active_patrons", size.alias("cohort_size"))


def duration_median_by_library(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, exact lower median and maximum of known durations per library."""
    known = _library_totals(spark, source_dir, F.col("duration").alias("days")).where(F.col("days").isNotNull())
    med = lower_median(known, list(LIBRARY), "days", "median_duration", times="loans")
    top = known.groupBy(*LIBRARY).agg(F.max("days").alias("max_duration"))
    joined = med.join(top, [med[c].eqNullSafe(top[c]) for c in LIBRARY]).select(
        *[med[c] for c in LIBRARY], "n", "median_duration", "max_duration"
    )
    return joined.select(*_library_out(), "n", "median_duration", "max_duration")


def rating_band(rating: Column) -> Column:
    return (
        F.when(rating.isNull(), "unrated")
        .when(rating.between(1, 3), "1-3")
        .when(rating.between(4, 6), "4-6")
        .when(rating.between(7, 8), "7-8")
        .when(rating.between(9, 10), "9-10")
        .otherwise("invalid")
    )


def rating_band_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans, costs and mean known duration per rating band of the book."""
    facts = _facts(spark, source_dir)
    return facts.groupBy(rating_band(F.col("rating")).alias("band")).agg(
        _count().alias("loans"), _money_sum().alias("total_costs"), F.avg("duration").cast("double").alias("mean_duration")
    )


def cross_city_patrons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patrons with loans in libraries outside their own city, and how many."""
    facts = _facts(spark, source_dir)
    elsewhere = F.col("lib_city").isNotNull() & F.col("patron_city").isNotNull() & (F.col("lib_city") != F.col("patron_city"))
    out = facts.groupBy(*PATRON).agg(
        F.count(F.when(elsewhere, F.lit(1))).alias("loans_elsewhere"), _count().alias("loans_total")
    )
    return out.where(F.col("loans_elsewhere") > 0).select(*_patron_out(), "loans_elsewhere", "loans_total")


# -- loan reports ----------------------------------------------------------------


def book_reloan_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per book_id: distinct lending days and the mean and longest gap between them."""
    rows = read_table(spark, extract_path(source_dir, "transactions"), TRANSACTIONS)
    days = rows.where(F.col("book_id").isNotNull()).select("book_id", "transaction_date").distinct()
    w = Window.partitionBy("book_id").orderBy("transaction_date")
    gaps = days.withColumn("_gap", F.datediff("transaction_date", F.lag("transaction_date").over(w)))
    return gaps.groupBy("book_id").agg(
        _count().alias("loan_days"),
        F.avg("_gap").cast("double").alias("mean_gap_days"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )


def books_never_lent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Books whose book_id no transactions row holds (exact comparison)."""
    books = read_table(spark, extract_path(source_dir, "books"), BOOKS)
    lent = read_table(spark, extract_path(source_dir, "transactions"), TRANSACTIONS).select("book_id").where(
        F.col("book_id").isNotNull()
    ).distinct()
    return books.join(lent, "book_id", "left_anti").select("book_id", "title")


def library_daily_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per library_id: the busiest day (earliest on a tie), its loans and active days."""
    rows = read_table(spark, extract_path(source_dir, "transactions"), TRANSACTIONS)
    day = ("library_id", "transaction_date")
    per_day = loans_together(rows, day).groupBy(*day).agg(_count().alias("loans"))
    return per_day.groupBy("library_id").agg(
        F.min_by("transaction_date", F.struct(-F.col("loans"), F.col("transaction_date"))).alias("peak_day"),
        F.max("loans").alias("peak_loans"),
        _count().alias("active_days"),
    )


def loan_type_mix_by_library(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans per library_id split by transaction type 1, 2, 3 and any other."""
    t = F.col("transaction_type")
    return _loans(spark, source_dir).groupBy("library_id").agg(
        _count().alias("loans"),
        F.count(F.when(t == 1, F.lit(1))).alias("type_1"),
        F.count(F.when(t == 2, F.lit(1))).alias("type_2"),
        F.count(F.when(t == 3, F.lit(1))).alias("type_3"),
        F.count(F.when(t.isNull() | ~t.isin(1, 2, 3), F.lit(1))).alias("other_types"),
    )


def weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans per weekday (1 = Monday .. 7 = Sunday) and their share of all loans."""
    total = F.sum("loans").over(Window.partitionBy())  # over seven rows
    counts = _loans(spark, source_dir).groupBy((F.weekday("transaction_date") + 1).alias("weekday")).agg(_count().alias("loans"))
    return counts.select(F.col("weekday").cast("int"), "loans", (F.col("loans") / total).cast("double").alias("share"))


def open_loans_by_library(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans without a duration per library_id, with the oldest such day and costs."""
    rows = read_table(spark, extract_path(source_dir, "transactions"), TRANSACTIONS)
    open_loans = distinct_loans(rows.where(F.col("duration").isNull()))  # copies are open alike
    return open_loans.groupBy("library_id").agg(
        _count().alias("open_loans"), F.min("transaction_date").alias("oldest_open"), _money_sum().alias("open_costs")
    )


def costs_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans whose fee lies more than five median absolute deviations from their
    library's median fee (any difference when the deviation is zero)."""
    loans = _loans(spark, source_dir).where(F.col("costs").isNotNull()).select("transaction_id", "library_id", "costs")
    med = lower_median(loans, ["library_id"], "costs", "median_costs").select(
        F.col("library_id").alias("_med_lib"), "median_costs"
    )
    dev = loans.join(med, F.col("library_id").eqNullSafe(F.col("_med_lib"))).select(
        "transaction_id", "library_id", "costs", "median_costs",
        F.abs(F.col("costs") - F.col("median_costs")).alias("_dev"),
    )
    mad = lower_median(dev, ["library_id"], "_dev", "mad").select(F.col("library_id").alias("_mad_lib"), "mad")
    scored = dev.join(mad, F.col("library_id").eqNullSafe(F.col("_mad_lib")))
    outlier = F.when(F.col("mad") == 0, F.col("_dev") > 0).otherwise(F.col("_dev") > F.col("mad") * 5)
    return scored.where(outlier).select(
        "transaction_id", "library_id", "costs",
        F.col("median_costs").cast("decimal(18,2)"), F.col("mad").cast("decimal(18,2)"),
    )


def author_birth_decade_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans and distinct authors by the birth decade of the book's author."""
    loans = _loans(spark, source_dir, LOAN_KEYS_WITH_BOOK).select("book_id")
    books = read_table(spark, extract_path(source_dir, "books"), BOOKS).select("book_id", "author_id")
    authors = read_table(spark, extract_path(source_dir, "authors"), AUTHORS).select("author_id", "birthdate")
    joined = loans.join(books, "book_id").join(authors, "author_id")
    decade = (F.floor(F.year("birthdate") / 10) * 10).cast("int")
    return joined.groupBy(decade.alias("decade")).agg(
        _count().alias("loans"), F.countDistinct("author_id").alias("authors")
    )


def patron_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patron_id: loans, visits (runs of loans at most seven days apart) and the
    most loans in one visit.

    Loans of one patron on one day always share a visit, so loans are first counted
    per (patron, day); the window then runs over a patron's distinct days, which the
    calendar bounds, instead of over the loans of a hot patron."""
    rows = read_table(spark, extract_path(source_dir, "transactions"), TRANSACTIONS).where(F.col("patron_id").isNotNull())
    day = ("patron_id", "transaction_date")
    per_day = loans_together(rows, day).groupBy(*day).agg(_count().alias("_n")).repartition(partitions_for(rows), "patron_id")
    w = Window.partitionBy("patron_id").orderBy("transaction_date")
    gap = F.datediff("transaction_date", F.lag("transaction_date").over(w))
    starts = per_day.withColumn("_new", F.when(gap.isNull() | (gap > 7), 1).otherwise(0))
    visits = starts.withColumn("_visit", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_visit = visits.groupBy("patron_id", "_visit").agg(F.sum("_n").alias("_loans"))
    return per_visit.groupBy("patron_id").agg(
        F.sum("_loans").cast("bigint").alias("loans"), _count().alias("visits"), F.max("_loans").cast("bigint").alias("longest_visit")
    )


# -- reference SQL -----------------------------------------------------------------
# Star reports are stated over fact_lend joined back to its dimensions by id, which
# is the definition the id-free ``resolved_loans`` must agree with.


STAR_FACTS_SQL = STAR_TABLES_SQL + """,
facts AS (
  SELECT f.costs, f.duration, f.lib, f.patron, dt.date AS transaction_date, dt.year, dt.month, dt.day,
         dl.library_name, dl.city AS lib_city, dl.state AS lib_state, dl.zip_code AS lib_zip,
         ps.last_name, ps.city AS patron_city, ps.state AS patron_state, db.title, db.author, db.rating
  FROM fact_lend f
  JOIN dim_time dt ON dt.id = f.t
  JOIN dim_library dl ON dl.id = f.lib
  JOIN patron_stage ps ON ps.id_dim = f.patron
  JOIN dim_book db ON db.id = f.book)
"""

STAR_SUMMARY_SQL = STAR_FACTS_SQL + """
SELECT year, library_name, count(*) AS loans, CAST(sum(costs) AS DECIMAL(28,2)) AS total_costs,
       CAST(sum(duration) AS BIGINT) AS total_duration
FROM facts GROUP BY year, library_name"""

LOANS_BY_MONTH_STATE_SQL = STAR_FACTS_SQL + """
SELECT year, month, patron_state AS state, count(*) AS loans, CAST(sum(costs) AS DECIMAL(28,2)) AS total_costs
FROM facts GROUP BY year, month, patron_state"""

COSTS_BY_QUARTER_STATE_SQL = STAR_FACTS_SQL + """
SELECT year, CAST((month - 1) // 3 + 1 AS INTEGER) AS quarter, lib_state AS state, count(*) AS loans,
       CAST(sum(costs) AS DECIMAL(28,2)) AS total_costs, count(*) FILTER (WHERE costs = 0) AS free_loans
FROM facts GROUP BY 1, 2, 3"""

LOANS_ROLLUP_SQL = STAR_FACTS_SQL + """
SELECT 3 AS level, year, lib_state AS state, library_name, count(*) AS loans, CAST(sum(costs) AS DECIMAL(28,2)) AS total_costs
  FROM facts GROUP BY year, lib_state, library_name
UNION ALL SELECT 2, year, lib_state, NULL, count(*), CAST(sum(costs) AS DECIMAL(28,2)) FROM facts GROUP BY year, lib_state
UNION ALL SELECT 1, year, NULL, NULL, count(*), CAST(sum(costs) AS DECIMAL(28,2)) FROM facts GROUP BY year
UNION ALL SELECT 0, NULL, NULL, NULL, count(*), CAST(sum(costs) AS DECIMAL(28,2)) FROM facts"""

TOP_BOOKS_PER_YEAR_SQL = STAR_FACTS_SQL + """,
counted AS (SELECT year, title, author, count(*) AS loans FROM facts GROUP BY year, title, author),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY loans DESC) AS INTEGER) AS rank FROM counted)
SELECT year, title, author, loans, rank FROM ranked WHERE rank <= 10"""

TOP_AUTHORS_BY_LOANS_SQL = STAR_FACTS_SQL + """,
counted AS (SELECT author, count(*) AS loans FROM facts GROUP BY author),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY loans DESC) AS INTEGER) AS rank FROM counted)
SELECT author, loans, rank FROM ranked WHERE rank <= 20"""

LIBRARY_RANK_IN_STATE_SQL = STAR_FACTS_SQL + """,
counted AS (SELECT library_name, lib_city, lib_state, lib_zip, year, count(*) AS loans FROM facts
            GROUP BY library_name, lib_city, lib_state, lib_zip, year)
SELECT library_name, lib_city AS city, lib_state AS state, lib_zip AS zip_code, year, loans,
       CAST(rank() OVER (PARTITION BY year, lib_state ORDER BY loans DESC) AS INTEGER) AS rank
FROM counted"""

LIBRARY_MONTHLY_RUNNING_TOTALS_SQL = STAR_FACTS_SQL + """,
counted AS (SELECT library_name, lib_city, lib_state, lib_zip, year, month, count(*) AS loans FROM facts
            GROUP BY library_name, lib_city, lib_state, lib_zip, year, month)
SELECT library_name, lib_city AS city, lib_state AS state, lib_zip AS zip_code, year, month, loans,
       CAST(sum(loans) OVER (PARTITION BY library_name, lib_city, lib_state, lib_zip ORDER BY year, month
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_loans
FROM counted"""

LIBRARY_YOY_GROWTH_SQL = STAR_FACTS_SQL + """,
counted AS (SELECT library_name, lib_city, lib_state, lib_zip, year, count(*) AS loans FROM facts
            GROUP BY library_name, lib_city, lib_state, lib_zip, year)
SELECT c.library_name, c.lib_city AS city, c.lib_state AS state, c.lib_zip AS zip_code, c.year, c.loans,
       p.loans AS prev_loans, CAST(c.loans - p.loans AS DOUBLE) / p.loans AS growth
FROM counted c LEFT JOIN counted p
  ON p.library_name IS NOT DISTINCT FROM c.library_name AND p.lib_city IS NOT DISTINCT FROM c.lib_city
 AND p.lib_state IS NOT DISTINCT FROM c.lib_state AND p.lib_zip IS NOT DISTINCT FROM c.lib_zip AND p.year = c.year - 1"""

PATRON_ACTIVITY_SQL = STAR_FACTS_SQL + """
SELECT last_name, patron_city AS city, patron_state AS state, count(*) AS loans, min(transaction_date) AS first_loan,
       max(transaction_date) AS last_loan, CAST(sum(costs) AS DECIMAL(28,2)) AS total_costs, count(DISTINCT lib) AS libraries
FROM facts GROUP BY last_name, patron_city, patron_state"""

INACTIVE_PATRONS_SQL = STAR_FACTS_SQL + """,
fact_days AS (SELECT f.patron, dt.date FROM fact_lend f JOIN dim_time dt ON dt.id = f.t),
last_day AS (SELECT patron, max(date) AS last_loan FROM fact_days GROUP BY patron)
SELECT m.id_alt AS patron_id, l.last_loan
FROM patron_key_map m LEFT JOIN last_day l ON l.patron = m.id_dim
WHERE l.last_loan IS NULL OR l.last_loan < (SELECT max(date) FROM fact_days) - INTERVAL 364 DAY"""

PATRON_COHORT_RETENTION_SQL = STAR_FACTS_SQL + """,
active AS (SELECT DISTINCT patron, year FROM facts),
cohorts AS (SELECT patron, min(year) AS cohort_year FROM active GROUP BY patron),
sizes AS (SELECT cohort_year, count(*) AS cohort_size FROM cohorts GROUP BY cohort_year)
SELECT c.cohort_year, CAST(a.year - c.cohort_year AS INTEGER) AS years_after, count(*) AS active_patrons, s.cohort_size
FROM active a JOIN cohorts c ON a.patron = c.patron JOIN sizes s ON s.cohort_year = c.cohort_year
GROUP BY c.cohort_year, a.year - c.cohort_year, s.cohort_size"""

DURATION_MEDIAN_BY_LIBRARY_SQL = STAR_FACTS_SQL + """
SELECT library_name, lib_city AS city, lib_state AS state, lib_zip AS zip_code, count(*) AS n,
       CAST(quantile_disc(duration, 0.5) AS BIGINT) AS median_duration, max(duration) AS max_duration
FROM facts WHERE duration IS NOT NULL GROUP BY library_name, lib_city, lib_state, lib_zip"""

RATING_BAND_USAGE_SQL = STAR_FACTS_SQL + """
SELECT CASE WHEN rating IS NULL THEN 'unrated' WHEN rating BETWEEN 1 AND 3 THEN '1-3' WHEN rating BETWEEN 4 AND 6 THEN '4-6'
            WHEN rating BETWEEN 7 AND 8 THEN '7-8' WHEN rating BETWEEN 9 AND 10 THEN '9-10' ELSE 'invalid' END AS band,
       count(*) AS loans, CAST(sum(costs) AS DECIMAL(28,2)) AS total_costs, avg(duration) AS mean_duration
FROM facts GROUP BY 1"""

CROSS_CITY_PATRONS_SQL = STAR_FACTS_SQL + """
SELECT last_name, patron_city AS city, patron_state AS state,
       count(*) FILTER (WHERE lib_city IS NOT NULL AND patron_city IS NOT NULL AND lib_city <> patron_city) AS loans_elsewhere,
       count(*) AS loans_total
FROM facts GROUP BY last_name, patron_city, patron_state HAVING loans_elsewhere > 0"""

BOOK_RELOAN_INTERVAL_SQL = """
WITH days AS (SELECT DISTINCT book_id, transaction_date FROM transactions WHERE book_id IS NOT NULL),
gaps AS (SELECT book_id, transaction_date - lag(transaction_date) OVER (PARTITION BY book_id ORDER BY transaction_date) AS gap FROM days)
SELECT book_id, count(*) AS loan_days, avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY book_id"""

BOOKS_NEVER_LENT_SQL = """
SELECT book_id, title FROM books b
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.book_id = b.book_id)"""

LIBRARY_DAILY_PEAK_SQL = """
WITH per_day AS (SELECT library_id, transaction_date, count(*) AS loans FROM (SELECT DISTINCT * FROM transactions)
                 GROUP BY library_id, transaction_date)
SELECT library_id, arg_min(transaction_date, (-loans, transaction_date)) AS peak_day, max(loans) AS peak_loans,
       count(*) AS active_days
FROM per_day GROUP BY library_id"""

LOAN_TYPE_MIX_BY_LIBRARY_SQL = """
SELECT library_id, count(*) AS loans, count(*) FILTER (WHERE transaction_type = 1) AS type_1,
       count(*) FILTER (WHERE transaction_type = 2) AS type_2, count(*) FILTER (WHERE transaction_type = 3) AS type_3,
       count(*) FILTER (WHERE transaction_type IS NULL OR transaction_type NOT IN (1, 2, 3)) AS other_types
FROM (SELECT DISTINCT * FROM transactions) GROUP BY library_id"""

WEEKDAY_PROFILE_SQL = """
WITH loans AS (SELECT DISTINCT * FROM transactions)
SELECT CAST(isodow(transaction_date) AS INTEGER) AS weekday, count(*) AS loans,
       count(*) / (SELECT count(*) FROM loans) AS share
FROM loans GROUP BY 1"""

OPEN_LOANS_BY_LIBRARY_SQL = """
SELECT library_id, count(*) AS open_loans, min(transaction_date) AS oldest_open,
       CAST(sum(costs) AS DECIMAL(28,2)) AS open_costs
FROM (SELECT DISTINCT * FROM transactions) WHERE duration IS NULL GROUP BY library_id"""

COSTS_OUTLIERS_SQL = """
WITH loans AS (SELECT DISTINCT * FROM transactions WHERE costs IS NOT NULL),
med AS (SELECT library_id, quantile_disc(costs, 0.5) AS m FROM loans GROUP BY library_id),
dev AS (SELECT l.transaction_id, l.library_id, l.costs, m.m, abs(l.costs - m.m) AS d
        FROM loans l JOIN med m ON l.library_id IS NOT DISTINCT FROM m.library_id),
mad AS (SELECT library_id, quantile_disc(d, 0.5) AS mad FROM dev GROUP BY library_id)
SELECT d.transaction_id, d.library_id, d.costs, CAST(d.m AS DECIMAL(18,2)) AS median_costs, CAST(a.mad AS DECIMAL(18,2)) AS mad
FROM dev d JOIN mad a ON d.library_id IS NOT DISTINCT FROM a.library_id
WHERE CASE WHEN a.mad = 0 THEN d.d > 0 ELSE d.d > 5 * a.mad END"""

AUTHOR_BIRTH_DECADE_LOANS_SQL = """
SELECT CAST(floor(year(a.birthdate) / 10) * 10 AS INTEGER) AS decade, count(*) AS loans, count(DISTINCT a.author_id) AS authors
FROM (SELECT DISTINCT * FROM transactions) t JOIN books b ON b.book_id = t.book_id JOIN authors a ON a.author_id = b.author_id
GROUP BY 1"""

PATRON_VISITS_SQL = """
WITH loans AS (SELECT DISTINCT * FROM transactions WHERE patron_id IS NOT NULL),
ordered AS (SELECT patron_id, transaction_date,
                   CASE WHEN transaction_date - lag(transaction_date) OVER w > 7
                          OR lag(transaction_date) OVER w IS NULL THEN 1 ELSE 0 END AS new_visit
            FROM loans WINDOW w AS (PARTITION BY patron_id ORDER BY transaction_date)),
numbered AS (SELECT patron_id, sum(new_visit) OVER (PARTITION BY patron_id ORDER BY transaction_date, new_visit DESC
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM ordered),
per_visit AS (SELECT patron_id, visit, count(*) AS n FROM numbered GROUP BY patron_id, visit)
SELECT patron_id, CAST(sum(n) AS BIGINT) AS loans, count(*) AS visits, max(n) AS longest_visit FROM per_visit GROUP BY patron_id"""
