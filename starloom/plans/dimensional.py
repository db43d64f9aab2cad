"""Jobs that expose the star's tables and its key resolution, one query each.

Each function takes the Spark session and the folder holding the source extracts
and returns a lazy DataFrame; nothing is written here (see ``starloom.plans.loads``
for the jobs that publish tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.lookups import all_present, lookup
from starloom.operators.quality import duplicate_keys
from starloom.plans.star import (
    BOOK_MATCH,
    FACT_KEYS,
    LOAN_KEYS_WITH_BOOK,
    LIBRARY_MATCH,
    PATRON_MATCH,
    book_rows,
    build_class_dimensions,
    build_dim_library,
    build_star,
    distinct_loans,
    library_rows,
    patron_rows,
    read_lending_sources,
)


def dim_book(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_class_dimensions(read_lending_sources(spark, source_dir)).dim_book


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_class_dimensions(read_lending_sources(spark, source_dir)).dim_time


def patron_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_class_dimensions(read_lending_sources(spark, source_dir)).patron_stage


def dim_patron(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_class_dimensions(read_lending_sources(spark, source_dir)).dim_patron


def dim_library(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_dim_library(read_lending_sources(spark, source_dir))


def patron_key_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_star(read_lending_sources(spark, source_dir)).patron_key_map


def library_key_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_star(read_lending_sources(spark, source_dir)).library_key_map


def fact_lend(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_star(read_lending_sources(spark, source_dir)).fact_lend


def fact_synthetic_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_star(read_lending_sources(spark, source_dir)).fact_keyed


def lookup_time_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transactions row with the id of the time dimension row of its day:
    null when there is none, an error when several match."""
    src = read_lending_sources(spark, source_dir)
    dims = build_class_dimensions(src)
    tx = src["transactions"].select("transaction_id", "transaction_date", "costs", "duration")
    out = lookup(tx, dims.time_keyed, {"transaction_date": "date"}, "id", "dim_time_id")
    return out.select("transaction_id", "dim_time_id", "costs", "duration")


def lookup_book_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transactions row whose book and author exist, with the dim_book id of equal
    title and author. A title and author held by several dim_book rows make the
    lookup ambiguous, and the query fails rather than pick one."""
    src = read_lending_sources(spark, source_dir)
    dims = build_class_dimensions(src)
    tx = src["transactions"].select("transaction_id", "book_id", "costs", "duration")
    tx_books = tx.join(book_rows(src["books"], src["authors"]).select("book_id", *BOOK_MATCH), "book_id")
    out = lookup(tx_books, dims.dim_book, {"title": "title", "author": "author"}, "id", "dim_book_id")
    return out.select("transaction_id", "dim_book_id", "costs", "duration")


def lookup_book_key_smallest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transactions row whose book and author exist, with the smallest dim_book id
    of equal title and author: books that share both count as one."""
    star = build_star(read_lending_sources(spark, source_dir))
    loans = star.src["transactions"].select("transaction_id", "book_id", "costs", "duration")
    books = star.book_key_map.where(F.col("id_dim").isNotNull())
    found = loans.join(books, F.col("book_id") == F.col("id_alt"))
    return found.select("transaction_id", F.col("id_dim").alias("dim_book_id"), "costs", "duration")


def lookup_patron_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transactions row with the patron dimension id from the exact staging map."""
    src = read_lending_sources(spark, source_dir)
    dims = build_class_dimensions(src)
    tx = src["transactions"].select("transaction_id", "patron_id", "costs", "duration")
    out = lookup(tx, dims.patron_stage, {"patron_id": "id_alt"}, "id_dim", "dim_patron_id")
    return out.select("transaction_id", "dim_patron_id", "costs", "duration")


def check_fact_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension-key combinations held by more than one fact row."""
    fact = build_star(read_lending_sources(spark, source_dir)).fact_lend
    return duplicate_keys(fact, FACT_KEYS, with_null_keys=False)


def _resolvable_keys(src: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Source keys that resolve in the star: their dimension row exists and its
    matching attributes are all non-null (so a canonical id exists)."""
    books = book_rows(src["books"], src["authors"]).where(all_present(BOOK_MATCH))
    libs = library_rows(src["library"], src["locations"]).where(all_present(LIBRARY_MATCH))
    pats = patron_rows(src["patrons"], src["locations"]).where(all_present(PATRON_MATCH))
    return (
        books.select("book_id").distinct().withColumn("_book_ok", F.lit(True)),
        libs.select("library_id").distinct().withColumn("_lib_ok", F.lit(True)),
        pats.select("patron_id").distinct().withColumn("_patron_ok", F.lit(True)),
    )


def loan_outcomes(src: dict[str, DataFrame]) -> DataFrame:
    """Every distinct loan with outcome 'resolved' or the first reason it drops out of
    the fact: 'book', then 'library', then 'patron'."""
    loans = distinct_loans(src["transactions"], LOAN_KEYS_WITH_BOOK)
    books, libs, pats = _resolvable_keys(src)
    joined = loans.join(books, "book_id", "left").join(libs, "library_id", "left").join(pats, "patron_id", "left")
    outcome = (
        F.when(F.col("_book_ok").isNull(), F.lit("book"))
        .when(F.col("_lib_ok").isNull(), F.lit("library"))
        .when(F.col("_patron_ok").isNull(), F.lit("patron"))
        .otherwise(F.lit("resolved"))
    )
    return joined.select(*loans.columns, outcome.alias("outcome"))


def unresolved_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    out = loan_outcomes(read_lending_sources(spark, source_dir))
    return out.where(F.col("outcome") != "resolved").select("transaction_id", F.col("outcome").alias("reason"))


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans and costs per outcome; 'resolved' equals the fact's rows and costs."""
    out = loan_outcomes(read_lending_sources(spark, source_dir))
    return out.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("costs").cast("decimal(28,2)").alias("total_costs")
    )


def namesake_merges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension rows that key resolution merges away: rows whose id is not the
    smallest among rows with equal matching attributes. The canonical rows are the
    rows with a null matching attribute plus one per distinct non-null tuple, so no
    ids are needed."""
    src = read_lending_sources(spark, source_dir)
    tables = [
        ("dim_book", book_rows(src["books"], src["authors"]), BOOK_MATCH),
        ("dim_patron", patron_rows(src["patrons"], src["locations"]), PATRON_MATCH),
        ("dim_library", library_rows(src["library"], src["locations"]), LIBRARY_MATCH),
    ]
    parts = []
    for name, rows, match in tables:
        complete = all_present(match)
        per_tuple = rows.groupBy(*match).agg(
            F.count(F.lit(1)).alias("_n"), F.max(complete.cast("int")).alias("_complete")
        )
        parts.append(
            per_tuple.agg(
                F.sum("_n").alias("dim_rows"),
                F.sum(F.when(F.col("_complete") == 1, F.lit(1)).otherwise(F.col("_n"))).alias("canonical_rows"),
            ).select(F.lit(name).alias("table_name"), "dim_rows", "canonical_rows")
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "table_name",
        F.coalesce(F.col("dim_rows"), F.lit(0)).cast("bigint").alias("dim_rows"),
        F.coalesce(F.col("canonical_rows"), F.lit(0)).cast("bigint").alias("canonical_rows"),
        F.coalesce(F.col("dim_rows") - F.col("canonical_rows"), F.lit(0)).cast("bigint").alias("merged_rows"),
    )


# Reference SQL for the star's tables, in a dialect both DuckDB and Spark accept.
# Ids number rows in source-key order with nulls first; book, time and patron share
# one sequence.
STAR_TABLES_SQL = """
WITH loans AS (SELECT DISTINCT * FROM transactions),
book_rows AS (
  SELECT b.book_id, b.title, b.rating, a.last_name AS author
  FROM books b JOIN authors a ON b.author_id = a.author_id),
dim_book AS (
  SELECT row_number() OVER (ORDER BY book_id NULLS FIRST, title NULLS FIRST, rating NULLS FIRST,
                                     author NULLS FIRST) AS id, * FROM book_rows),
days AS (SELECT DISTINCT transaction_date AS date FROM transactions),
dim_time AS (
  SELECT (SELECT count(*) FROM dim_book) + row_number() OVER (ORDER BY date) AS id, date,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day FROM days),
patron_rows AS (
  SELECT p.patron_id, p.last_name, c.city, c.state
  FROM patrons p JOIN locations c ON p.location_id = c.location_id),
patron_stage AS (
  SELECT (SELECT count(*) FROM dim_book) + (SELECT count(*) FROM days)
         + row_number() OVER (ORDER BY patron_id NULLS FIRST, last_name NULLS FIRST, city NULLS FIRST,
                                       state NULLS FIRST) AS id_dim,
         patron_id AS id_alt, last_name, city, state FROM patron_rows),
library_rows AS (
  SELECT l.library_id, l.name AS library_name, c.city, c.state, c.zip_code
  FROM library l JOIN locations c ON l.location_id = c.location_id),
dim_library AS (
  SELECT row_number() OVER (ORDER BY library_id NULLS FIRST, library_name NULLS FIRST, city NULLS FIRST,
                                     state NULLS FIRST, zip_code NULLS FIRST) AS id, * FROM library_rows),
patron_key_map AS (
  SELECT pr.patron_id AS id_alt, min(ps.id_dim) AS id_dim
  FROM patron_rows pr JOIN patron_stage ps
    ON pr.last_name = ps.last_name AND pr.city = ps.city AND pr.state = ps.state
  GROUP BY pr.patron_id),
library_key_map AS (
  SELECT lr.library_id AS id_alt, min(d.id) AS id_dim
  FROM library_rows lr JOIN dim_library d
    ON lr.library_name = d.library_name AND lr.city = d.city AND lr.state = d.state AND lr.zip_code = d.zip_code
  GROUP BY lr.library_id),
book_key_map AS (
  SELECT br.book_id AS id_alt, min(d.id) AS id_dim
  FROM book_rows br JOIN dim_book d ON br.title = d.title AND br.author = d.author
  GROUP BY br.book_id),
fact_lend AS (
  SELECT dt.id AS t, lm.id_dim AS lib, bm.id_dim AS book, pm.id_dim AS patron, t.costs, t.duration
  FROM loans t
  JOIN dim_time dt ON dt.date = t.transaction_date
  JOIN library_key_map lm ON lm.id_alt = t.library_id
  JOIN book_key_map bm ON bm.id_alt = t.book_id
  JOIN patron_key_map pm ON pm.id_alt = t.patron_id)
"""

DIM_BOOK_SQL = STAR_TABLES_SQL + "SELECT id, title, rating, author FROM dim_book"
DIM_TIME_SQL = STAR_TABLES_SQL + "SELECT id, year, month, day FROM dim_time"
PATRON_STAGE_SQL = STAR_TABLES_SQL + "SELECT id_dim, id_alt, last_name, city, state FROM patron_stage"
DIM_PATRON_SQL = STAR_TABLES_SQL + "SELECT id_dim AS id, last_name, city, state FROM patron_stage"
DIM_LIBRARY_SQL = STAR_TABLES_SQL + "SELECT id, library_name, city, state, zip_code FROM dim_library"
PATRON_KEY_MAP_SQL = STAR_TABLES_SQL + "SELECT id_alt, id_dim FROM patron_key_map"
LIBRARY_KEY_MAP_SQL = STAR_TABLES_SQL + "SELECT id_alt, id_dim FROM library_key_map"
FACT_LEND_SQL = STAR_TABLES_SQL + "SELECT t, lib, book, patron, costs, duration FROM fact_lend"
CHECK_FACT_GRAIN_SQL = STAR_TABLES_SQL + """
SELECT t, lib, book, patron, count(*) AS occurrences FROM fact_lend
GROUP BY t, lib, book, patron HAVING count(*) > 1"""
LOOKUP_TIME_KEY_SQL = STAR_TABLES_SQL + """
SELECT t.transaction_id, d.id AS dim_time_id, t.costs, t.duration
FROM transactions t LEFT JOIN dim_time d ON d.date = t.transaction_date"""
LOOKUP_PATRON_KEY_SQL = STAR_TABLES_SQL + """
SELECT t.transaction_id, ps.id_dim AS dim_patron_id, t.costs, t.duration
FROM transactions t LEFT JOIN patron_stage ps ON ps.id_alt = t.patron_id"""
LOAN_OUTCOMES_SQL = STAR_TABLES_SQL + """,
outcomes AS (
  SELECT t.transaction_id, t.costs,
    CASE WHEN t.book_id NOT IN (SELECT id_alt FROM book_key_map) OR t.book_id IS NULL THEN 'book'
         WHEN t.library_id NOT IN (SELECT id_alt FROM library_key_map) THEN 'library'
         WHEN t.patron_id NOT IN (SELECT id_alt FROM patron_key_map) OR t.patron_id IS NULL THEN 'patron'
         ELSE 'resolved' END AS outcome
  FROM loans t)
"""
UNRESOLVED_LOANS_SQL = LOAN_OUTCOMES_SQL + "SELECT transaction_id, outcome AS reason FROM outcomes WHERE outcome <> 'resolved'"
FACT_RECONCILIATION_SQL = LOAN_OUTCOMES_SQL + """
SELECT outcome, count(*) AS loans, CAST(sum(costs) AS DECIMAL(28,2)) AS total_costs FROM outcomes GROUP BY outcome"""
NAMESAKE_MERGES_SQL = STAR_TABLES_SQL + """,
counted AS (
  SELECT 'dim_book' AS table_name, count(*) AS dim_rows,
         count(*) FILTER (WHERE id = (SELECT min(d2.id) FROM dim_book d2 WHERE d2.title = d.title AND d2.author = d.author)
                          OR title IS NULL OR author IS NULL) AS canonical_rows
  FROM dim_book d
  UNION ALL
  SELECT 'dim_patron', count(*),
         count(*) FILTER (WHERE id_dim = (SELECT min(d2.id_dim) FROM patron_stage d2 WHERE d2.last_name = d.last_name
                                          AND d2.city = d.city AND d2.state = d.state)
                          OR last_name IS NULL OR city IS NULL OR state IS NULL)
  FROM patron_stage d
  UNION ALL
  SELECT 'dim_library', count(*),
         count(*) FILTER (WHERE id = (SELECT min(d2.id) FROM dim_library d2 WHERE d2.library_name = d.library_name
                                      AND d2.city = d.city AND d2.state = d.state AND d2.zip_code = d.zip_code)
                          OR library_name IS NULL OR city IS NULL OR state IS NULL OR zip_code IS NULL)
  FROM dim_library d)
SELECT table_name, dim_rows, canonical_rows, dim_rows - canonical_rows AS merged_rows FROM counted"""
