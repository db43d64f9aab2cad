"""Integrity reports over the source extracts, one per kind of declared rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import quality
from starloom.plans.model import ALL_INPUT_SPECS, BOOKS, LOCATIONS, SOURCES
from starloom.sources.extracts import read_sources


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of every required source column (keys included)."""
    src = read_sources(spark, source_dir, SOURCES)
    return _union([quality.null_counts(src[s.name], s.name, s.all_required) for s in SOURCES])


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source key values that are null or held by more than one row."""
    src = read_sources(spark, source_dir, SOURCES)
    parts = []
    for s in SOURCES:
        (key,) = s.key
        bad = quality.duplicate_keys(src[s.name].select(key), [key])
        parts.append(bad.select(F.lit(s.name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "occurrences"))
    return _union(parts)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """(city, state, zip_code) combinations held by several locations."""
    src = read_sources(spark, source_dir, [LOCATIONS])
    (cols,) = LOCATIONS.unique
    return quality.unique_violations(src["locations"].select(*cols), cols)


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null references without a parent row, per child table and column."""
    src = read_sources(spark, source_dir, SOURCES)
    parts = []
    for s in SOURCES:
        for fk in s.foreign_keys:
            (col,) = fk.columns
            bad = quality.foreign_key_violations(src[s.name], fk.columns, src[fk.parent], fk.parent_columns)
            parts.append(
                bad.select(
                    F.lit(s.name).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.col(col).cast("string").alias("missing_value"),
                    "occurrences",
                )
            )
    return _union(parts)


def check_predicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Books whose rating is known and outside 1..10."""
    books = read_sources(spark, source_dir, [BOOKS])["books"]
    (name_rule,) = BOOKS.check_columns()
    return quality.predicate_violations(books, name_rule[1]).select("book_id", "rating")


def check_max_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Too-long values and the longest value of every width-limited source column."""
    src = read_sources(spark, source_dir, SOURCES)
    return _union([quality.length_report(src[s.name], s.name, s.max_lengths) for s in SOURCES if s.max_lengths])


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each source table and of the loan change feed."""
    src = read_sources(spark, source_dir, ALL_INPUT_SPECS.values())
    return quality.row_counts(src)


CHECK_NOT_NULL_SQL = """
SELECT 'locations' AS table_name, 'location_id' AS column_name, count(*) FILTER (WHERE location_id IS NULL) AS null_rows FROM locations
UNION ALL SELECT 'library', 'library_id', count(*) FILTER (WHERE library_id IS NULL) FROM library
UNION ALL SELECT 'authors', 'author_id', count(*) FILTER (WHERE author_id IS NULL) FROM authors
UNION ALL SELECT 'authors', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM authors
UNION ALL SELECT 'books', 'book_id', count(*) FILTER (WHERE book_id IS NULL) FROM books
UNION ALL SELECT 'books', 'title', count(*) FILTER (WHERE title IS NULL) FROM books
UNION ALL SELECT 'patrons', 'patron_id', count(*) FILTER (WHERE patron_id IS NULL) FROM patrons
UNION ALL SELECT 'patrons', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM patrons
UNION ALL SELECT 'transactions', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM transactions
UNION ALL SELECT 'transactions', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM transactions
UNION ALL SELECT 'transactions', 'transaction_type', count(*) FILTER (WHERE transaction_type IS NULL) FROM transactions
UNION ALL SELECT 'transactions', 'costs', count(*) FILTER (WHERE costs IS NULL) FROM transactions
UNION ALL SELECT 'transactions', 'library_id', count(*) FILTER (WHERE library_id IS NULL) FROM transactions
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'locations' AS table_name, CAST(location_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM locations
  GROUP BY location_id HAVING count(*) > 1 OR location_id IS NULL
UNION ALL SELECT 'library', CAST(library_id AS VARCHAR), count(*) FROM library
  GROUP BY library_id HAVING count(*) > 1 OR library_id IS NULL
UNION ALL SELECT 'authors', CAST(author_id AS VARCHAR), count(*) FROM authors
  GROUP BY author_id HAVING count(*) > 1 OR author_id IS NULL
UNION ALL SELECT 'books', book_id, count(*) FROM books
  GROUP BY book_id HAVING count(*) > 1 OR book_id IS NULL
UNION ALL SELECT 'patrons', CAST(patron_id AS VARCHAR), count(*) FROM patrons
  GROUP BY patron_id HAVING count(*) > 1 OR patron_id IS NULL
UNION ALL SELECT 'transactions', CAST(transaction_id AS VARCHAR), count(*) FROM transactions
  GROUP BY transaction_id HAVING count(*) > 1 OR transaction_id IS NULL
"""

CHECK_UNIQUE_SQL = """
SELECT city, state, zip_code, count(*) AS occurrences FROM locations
WHERE city IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL
GROUP BY city, state, zip_code HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT 'library' AS table_name, 'location_id' AS column_name, CAST(location_id AS VARCHAR) AS missing_value, count(*) AS occurrences
  FROM library WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
  GROUP BY location_id
UNION ALL SELECT 'books', 'author_id', CAST(author_id AS VARCHAR), count(*)
  FROM books WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM authors WHERE author_id IS NOT NULL)
  GROUP BY author_id
UNION ALL SELECT 'patrons', 'location_id', CAST(location_id AS VARCHAR), count(*)
  FROM patrons WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
  GROUP BY location_id
UNION ALL SELECT 'transactions', 'patron_id', CAST(patron_id AS VARCHAR), count(*)
  FROM transactions WHERE patron_id IS NOT NULL AND patron_id NOT IN (SELECT patron_id FROM patrons WHERE patron_id IS NOT NULL)
  GROUP BY patron_id
UNION ALL SELECT 'transactions', 'book_id', book_id, count(*)
  FROM transactions WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books WHERE book_id IS NOT NULL)
  GROUP BY book_id
UNION ALL SELECT 'transactions', 'library_id', CAST(library_id AS VARCHAR), count(*)
  FROM transactions WHERE library_id IS NOT NULL AND library_id NOT IN (SELECT library_id FROM library WHERE library_id IS NOT NULL)
  GROUP BY library_id
"""

CHECK_PREDICATE_SQL = "SELECT book_id, rating FROM books WHERE rating IS NOT NULL AND (rating < 1 OR rating > 10)"

CHECK_MAX_LENGTH_SQL = """
SELECT 'locations' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE length(city) > 30) AS too_long, CAST(max(length(city)) AS INTEGER) AS max_length FROM locations
UNION ALL SELECT 'locations', 'state', count(*) FILTER (WHERE length(state) > 30), max(length(state)) FROM locations
UNION ALL SELECT 'locations', 'zip_code', count(*) FILTER (WHERE length(zip_code) > 10), max(length(zip_code)) FROM locations
UNION ALL SELECT 'library', 'name', count(*) FILTER (WHERE length(name) > 30), max(length(name)) FROM library
UNION ALL SELECT 'authors', 'last_name', count(*) FILTER (WHERE length(last_name) > 30), max(length(last_name)) FROM authors
UNION ALL SELECT 'authors', 'first_name', count(*) FILTER (WHERE length(first_name) > 30), max(length(first_name)) FROM authors
UNION ALL SELECT 'books', 'book_id', count(*) FILTER (WHERE length(book_id) > 20), max(length(book_id)) FROM books
UNION ALL SELECT 'books', 'title', count(*) FILTER (WHERE length(title) > 50), max(length(title)) FROM books
UNION ALL SELECT 'patrons', 'last_name', count(*) FILTER (WHERE length(last_name) > 30), max(length(last_name)) FROM patrons
UNION ALL SELECT 'patrons', 'first_name', count(*) FILTER (WHERE length(first_name) > 30), max(length(first_name)) FROM patrons
UNION ALL SELECT 'patrons', 'street_address', count(*) FILTER (WHERE length(street_address) > 50), max(length(street_address)) FROM patrons
UNION ALL SELECT 'transactions', 'book_id', count(*) FILTER (WHERE length(book_id) > 20), max(length(book_id)) FROM transactions
"""

ROW_COUNTS_SQL = """
SELECT 'locations' AS table_name, count(*) AS row_count FROM locations
UNION ALL SELECT 'library', count(*) FROM library
UNION ALL SELECT 'authors', count(*) FROM authors
UNION ALL SELECT 'books', count(*) FROM books
UNION ALL SELECT 'patrons', count(*) FROM patrons
UNION ALL SELECT 'transactions', count(*) FROM transactions
UNION ALL SELECT 'loan_feed', count(*) FROM loan_feed
"""
