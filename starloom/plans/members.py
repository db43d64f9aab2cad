"""Dimensions that stay up to date without renumbering.

Here each dimension keeps the source id of every row beside its own id. That register
lasts: a member that changes keeps its id, and a new one gets an id that no row has had,
so facts that refer to the dimensions stay valid. Members are never removed, since facts
may refer to them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_parts
from starloom.operators.keys import assign_keys
from starloom.plans.feed import VALID_CHANGES_SQL, read_feed, valid_changes
from starloom.plans.history import counting_changes
from starloom.plans.model import BOOK_FEED, LIBRARY_FEED, PATRON_FEED
from starloom.plans.star import (
    BOOK_MATCH,
    LIBRARY_MATCH,
    PATRON_MATCH,
    book_rows,
    build_class_dimensions,
    library_keyed,
    library_rows,
    patron_rows,
    read_lending_sources,
)
from starloom.session import scratch_dir
from starloom.sources.extracts import read_sources
from starloom.sources.store import TableStore


@dataclass(frozen=True)
class Dimension:
    """A dimension of one source table: ``rows`` joins the table, or its feed, to ``parent``."""

    name: str
    source: str
    feed: str
    key: str
    parent: str
    attributes: tuple[str, ...]
    rows: Callable[..., DataFrame]


DIMENSIONS = (
    Dimension("dim_book", "books", BOOK_FEED.name, "book_id", "authors", (*BOOK_MATCH, "rating"), book_rows),
    Dimension("dim_patron", "patrons", PATRON_FEED.name, "patron_id", "locations", PATRON_MATCH, patron_rows),
    Dimension("dim_library", "library", LIBRARY_FEED.name, "library_id", "locations", LIBRARY_MATCH, library_rows),
)
TIME = "dim_time"
#: Attributes of all dimensions as the reports of changes list them.
REPORTED = {
    "title": "string", "rating": "int", "author": "string", "last_name": "string", "library_name": "string", "city": "string", "state": "string", "zip_code": "string",
}
DAY_PARTS = {"year": "int", "month": "int", "day": "int"}


def publish_members(src: dict[str, DataFrame], store: TableStore) -> None:
    """Build the four dimensions from the source tables and publish them with source ids."""
    dims = build_class_dimensions(src)
    tables = {"dim_book": dims.book_keyed, TIME: dims.time_keyed, "dim_patron": dims.stage_keyed, "dim_library": library_keyed(src)}
    store.commit("members", {name: store.stage(name, rows) for name, rows in tables.items()})


def described_members(dimension: Dimension, feed: DataFrame, parent: DataFrame) -> DataFrame:
    """Source id and attributes of each member that the feed describes, the latest change
    winning. Deletes describe nothing, nor do changes without a matching parent."""
    changes = dimension.rows(counting_changes(feed).where("op <> 'D'"), parent, "ingested_at", "feed_seq")
    latest = F.max_by(F.struct(*dimension.attributes), F.struct("ingested_at", "feed_seq"))
    return changes.groupBy(dimension.key).agg(latest.alias("_now")).select(dimension.key, "_now.*")


def _next_id(store: TableStore) -> int:
    """An id above those of all dimensions."""
    return 1 + max(store.read(name).agg(F.max("id")).first()[0] or 0 for name in (TIME, *[d.name for d in DIMENSIONS]))


def _report(rows: DataFrame, table: str, key: str, columns: dict[str, str], *more: str) -> DataFrame:
    """Changed rows of one dimension under the columns that all of them share."""
    shared = [F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()]
    return rows.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("source_id"), *more, "id", *shared)


def refresh_members(src: dict[str, DataFrame], feeds: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Bring the published book, patron and library dimensions up to what their feeds say.

    Returns the rows added or changed. Only members that a feed describes are compared;
    applying the same feeds again changes nothing.
    """
    paths, reports, start = {}, [], _next_id(store)
    for d in DIMENSIONS:
        current = store.read(d.name)
        before = current.select(d.key, F.col("id").alias("_id"), F.struct(*d.attributes).alias("_before"))
        found = described_members(d, feeds[d.feed], src[d.parent]).join(before, d.key, "left")
        differing = found.where(F.col("_id").isNull() | ~F.struct(*d.attributes).eqNullSafe(F.col("_before"))).drop("_before").checkpoint(eager=True)
        added = assign_keys(differing.where("_id is null").drop("_id"), [d.key], start=start).withColumn("change", F.lit("added"))
        changed = differing.where("_id is not null").withColumnRenamed("_id", "id").withColumn("change", F.lit("changed"))
        changes = added.unionByName(changed).checkpoint(eager=True)
        start += added.count()
        kept = current.join(changes.select(d.key), d.key, "left_anti")
        paths[d.name] = store.stage(d.name, kept.unionByName(changes.select(*current.columns)))
        reports.append(_report(changes, d.name, d.key, REPORTED, "change"))
    store.commit("members_refresh", paths)
    return reduce(DataFrame.unionByName, reports)


def extend_members(src: dict[str, DataFrame], feeds: dict[str, DataFrame], loans: DataFrame, store: TableStore) -> DataFrame:
    """Add the books, patrons, libraries and days that only changed loans name.

    ``loans`` are the new rows of inserted and updated loans. A member is added if its
    source table lacks it and its feed describes it; existing rows stay as they are.
    Returns the added rows; running again adds nothing.
    """
    paths, reports, start = {}, [], _next_id(store)

    def missing(column: str, *known: DataFrame) -> DataFrame:
        """Values that loans name and none of the known tables has."""
        named = loans.select(column).where(F.col(column).isNotNull()).distinct()
        return reduce(lambda left, table: left.join(table, column, "left_anti"), known, named)

    day = "transaction_date"
    current = store.read(TIME)
    new = missing(day, src["transactions"].select(day).distinct(), current.select(F.col("date").alias(day)))
    rows = {TIME: (new.select(F.col(day).alias("date"), *date_parts(day)), "date")}
    for d in DIMENSIONS:
        new = missing(d.key, src[d.source].select(d.key), store.read(d.name).select(d.key))
        rows[d.name] = (described_members(d, feeds[d.feed], src[d.parent]).join(new, d.key, "left_semi"), d.key)
    for name, (new, key) in rows.items():
        added = assign_keys(new, [key], start=start).checkpoint(eager=True)
        start += added.count()
        current = store.read(name)
        paths[name] = store.stage(name, current.unionByName(added.select(*current.columns)))
        reports.append(_report(added, name, key, REPORTED | DAY_PARTS))
    store.commit("members_extend", paths)
    return reduce(DataFrame.unionByName, reports)


def read_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, (BOOK_FEED, PATRON_FEED, LIBRARY_FEED))


def dimension_feed_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the dimensions, apply their change feeds, and list what was added or changed."""
    src = read_lending_sources(spark, source_dir)
    store = TableStore(spark, scratch_dir(spark, "dimension_feed_refresh"))
    publish_members(src, store)
    return refresh_members(src, read_feeds(spark, source_dir), store)


def loan_feed_dimension_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the dimensions and add the members that only the loan change feed brings."""
    src = read_lending_sources(spark, source_dir)
    store = TableStore(spark, scratch_dir(spark, "loan_feed_dimension_changes"))
    publish_members(src, store)
    loans = valid_changes(read_feed(spark, source_dir)).where("op <> 'D'")
    return extend_members(src, read_feeds(spark, source_dir), loans, store)


# Reference SQL, without the ids: what each feed says last of a member, beside the dimension.
_DESCRIBED_SQL = """
book_now AS (
  SELECT f.book_id AS k, f.title, f.rating, a.last_name AS author FROM book_feed f JOIN authors a USING (author_id)
  WHERE upper(trim(f.op)) IN ('I', 'U') QUALIFY row_number() OVER (PARTITION BY f.book_id ORDER BY f.ingested_at DESC, f.feed_seq DESC) = 1),
patron_now AS (
  SELECT f.patron_id AS k, f.last_name, l.city, l.state FROM patron_feed f JOIN locations l USING (location_id)
  WHERE upper(trim(f.op)) IN ('I', 'U') QUALIFY row_number() OVER (PARTITION BY f.patron_id ORDER BY f.ingested_at DESC, f.feed_seq DESC) = 1),
library_now AS (
  SELECT f.library_id AS k, f.name AS library_name, l.city, l.state, l.zip_code FROM library_feed f JOIN locations l USING (location_id)
  WHERE upper(trim(f.op)) IN ('I', 'U') QUALIFY row_number() OVER (PARTITION BY f.library_id ORDER BY f.ingested_at DESC, f.feed_seq DESC) = 1)"""

DIMENSION_FEED_REFRESH_SQL = f"""
WITH {_DESCRIBED_SQL},
book_old AS (SELECT book_id AS k, title, rating, last_name AS author FROM books JOIN authors USING (author_id)),
patron_old AS (SELECT patron_id AS k, last_name, city, state FROM patrons JOIN locations USING (location_id)),
library_old AS (SELECT library_id AS k, name AS library_name, city, state, zip_code FROM library JOIN locations USING (location_id)),
added AS (
  SELECT 'dim_book' AS table_name, n.k AS source_id, title, rating, author, NULL AS last_name, NULL AS library_name, NULL AS city, NULL AS state, NULL AS zip_code,
    n.k NOT IN (SELECT k FROM book_old) AS new FROM (FROM book_now EXCEPT FROM book_old) n
  UNION ALL SELECT 'dim_patron', n.k::VARCHAR, NULL, NULL, NULL, last_name, NULL, city, state, NULL, n.k NOT IN (SELECT k FROM patron_old) FROM (FROM patron_now EXCEPT FROM patron_old) n
  UNION ALL SELECT 'dim_library', n.k::VARCHAR, NULL, NULL, NULL, NULL, library_name, city, state, zip_code, n.k NOT IN (SELECT k FROM library_old) FROM (FROM library_now EXCEPT FROM library_old) n)
SELECT table_name, source_id, CASE WHEN new THEN 'added' ELSE 'changed' END AS change, title, rating, author, last_name, library_name, city, state, zip_code FROM added"""

LOAN_FEED_DIMENSION_CHANGES_SQL = f"""{VALID_CHANGES_SQL}, loans AS (SELECT * FROM valid WHERE op <> 'D'), {_DESCRIBED_SQL}
SELECT 'dim_book' AS table_name, k AS source_id, title, rating, author, NULL AS last_name, NULL AS library_name, NULL AS city, NULL AS state, NULL AS zip_code, NULL AS year, NULL AS month, NULL AS day
FROM book_now WHERE k IN (SELECT book_id FROM loans) AND k NOT IN (SELECT book_id FROM books)
UNION ALL SELECT 'dim_patron', k::VARCHAR, NULL, NULL, NULL, last_name, NULL, city, state, NULL, NULL, NULL, NULL
FROM patron_now WHERE k IN (SELECT patron_id FROM loans) AND k NOT IN (SELECT patron_id FROM patrons)
UNION ALL SELECT 'dim_library', k::VARCHAR, NULL, NULL, NULL, NULL, library_name, city, state, zip_code, NULL, NULL, NULL
FROM library_now WHERE k IN (SELECT library_id FROM loans) AND k NOT IN (SELECT library_id FROM library)
UNION ALL SELECT DISTINCT 'dim_time', transaction_date::VARCHAR, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, year(transaction_date), month(transaction_date), day(transaction_date)
FROM loans WHERE transaction_date NOT IN (SELECT transaction_date FROM transactions)"""
