"""The loan change feed: validation, typed changes, merging and history.

The feed delivers loans as text: op "I", "U" or "D" (any case, padded), dates in
two spellings and fees as decimal text. Valid changes are typed; failing rows go
to a quarantine table with the rule they break.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import parse_date_text
from starloom.functions.numbers import parse_decimal_text
from starloom.operators.merge import apply_changes
from starloom.plans.model import LOAN_FEED, TRANSACTIONS
from starloom.plans.star import LOAN_KEYS_WITH_BOOK
from starloom.session import scratch_dir
from starloom.sources.extracts import extract_path, read_table
from starloom.sources.store import TableStore

LOAN_COLUMNS = TRANSACTIONS.columns
CHANGE_COLUMNS = ["feed_seq", "ingested_at", "op", *LOAN_COLUMNS]
DEFAULT_AS_OF = dt.datetime(2026, 6, 30, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, extract_path(source_dir, "loan_feed"), LOAN_FEED)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    # The instant's wall-clock time in the session zone, moved to UTC wall-clock time.
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), c.cast("timestamp_ntz")))


def validated_changes(feed: DataFrame) -> DataFrame:
    """Every feed row typed, with ``reject_reason`` null when it passes.

    Rules, first failing one reported: op must be I, U or D after trimming and
    upper-casing; transaction_id must be present; for I and U the date must be a real
    date written YYYY-MM-DD or YYYY/MM/DD, costs an optionally signed integer or
    decimal with at most two fractional digits (spaces trimmed), and
    transaction_type and library_id present. D rows carry nulls after transaction_id.
    """
    op = F.upper(F.trim(F.col("op")))
    is_delete = op == F.lit("D")
    date = parse_date_text("transaction_date")
    costs = parse_decimal_text("costs")
    reason = (
        F.when(op.isNull() | ~op.isin("I", "U", "D"), F.lit("op"))
        .when(F.col("transaction_id").isNull(), F.lit("transaction_id"))
        .when(is_delete, F.lit(None).cast("string"))
        .when(date.isNull(), F.lit("transaction_date"))
        .when(costs.isNull(), F.lit("costs"))
        .when(F.col("transaction_type").isNull(), F.lit("transaction_type"))
        .when(F.col("library_id").isNull(), F.lit("library_id"))
    )

    def unless_delete(c: Column, kind: str) -> Column:
        return F.when(~is_delete, c).otherwise(F.lit(None).cast(kind))

    return feed.select(
        "feed_seq",
        "ingested_at",
        op.alias("op"),
        "transaction_id",
        unless_delete(F.col("patron_id"), "bigint").alias("patron_id"),
        unless_delete(F.col("book_id"), "string").alias("book_id"),
        unless_delete(date, "date").alias("transaction_date"),
        unless_delete(F.col("transaction_type"), "int").alias("transaction_type"),
        unless_delete(costs, "decimal(18,2)").alias("costs"),
        unless_delete(F.col("duration"), "bigint").alias("duration"),
        unless_delete(F.col("library_id"), "bigint").alias("library_id"),
        reason.alias("reject_reason"),
        F.to_json(F.struct(*[F.col(c) for c in LOAN_FEED.columns])).alias("raw"),
    )


def valid_changes(feed: DataFrame) -> DataFrame:
    return validated_changes(feed).where(F.col("reject_reason").isNull()).select(*CHANGE_COLUMNS)


def quarantined_changes(feed: DataFrame) -> DataFrame:
    return validated_changes(feed).where(F.col("reject_reason").isNotNull()).select(
        "feed_seq", "reject_reason", "raw"
    )


def ingest_feed(spark: SparkSession, feed: DataFrame, store: TableStore) -> dict[str, str]:
    """Write typed valid changes and the quarantine, published together."""
    checked = validated_changes(feed).checkpoint(eager=True)
    typed = store.stage("loan_changes", checked.where(F.col("reject_reason").isNull()).select(*CHANGE_COLUMNS))
    bad = store.stage(
        "loan_changes_quarantine",
        checked.where(F.col("reject_reason").isNotNull()).select("feed_seq", "reject_reason", "raw"),
    )
    tables = {"loan_changes": typed, "loan_changes_quarantine": bad}
    store.commit("loan_feed_ingest", tables)
    return tables


def loan_feed_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the ingest into a fresh store and return the typed changes as written."""
    store = TableStore(spark, scratch_dir(spark, "loan_feed_ingest"))
    ingest_feed(spark, read_feed(spark, source_dir), store)
    return store.read("loan_changes")


def parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each feed row's date text and its parsed date (null unless strictly valid)."""
    feed = read_feed(spark, source_dir)
    return feed.select("feed_seq", F.col("transaction_date").alias("date_text"), parse_date_text("transaction_date").alias("parsed"))


def merge_changes(loans: DataFrame, changes: DataFrame, distinct: bool = False) -> DataFrame:
    """The loans after applying valid changes, latest feed_seq per loan winning. Repeated
    rows of ``loans`` become one unless they are known to be ``distinct``."""
    return apply_changes(loans, changes, "transaction_id", LOAN_COLUMNS, copies=None if distinct else LOAN_KEYS_WITH_BOOK)


def upsert_loans(spark: SparkSession, base: DataFrame, changes: DataFrame, store: TableStore) -> dict:
    """Merge valid changes into the stored loans table and record how far the feed
    has been applied.

    The first run starts from ``base``, whose repeated rows the merge makes one. Each run applies only the
    changes with a feed_seq above the last applied one, so a rerun with the same
    feed changes nothing and a stopped run resumes where the last commit ended; the
    merged table and the new position are published by one commit."""
    info = store.last_info("loans_upsert") or {}
    last_seq = info.get("last_seq")
    stored = store.read("loans")
    pending = changes if last_seq is None else changes.where(F.col("feed_seq") > F.lit(last_seq))
    pending = pending.checkpoint(eager=True)
    top = pending.agg(F.max("feed_seq")).first()[0]
    if top is None and last_seq is not None:
        return info
    path = store.stage("loans", merge_changes(base if stored is None else stored, pending, distinct=stored is not None))
    new_info = {"last_seq": top if top is not None else last_seq}
    store.commit("loans_upsert", {"loans": path}, new_info)
    return new_info


def transactions_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct transactions with all valid feed changes applied, written to a
    fresh store by ``upsert_loans`` and read back."""
    store = TableStore(spark, scratch_dir(spark, "transactions_upsert"))
    base = read_table(spark, extract_path(source_dir, "transactions"), TRANSACTIONS)
    upsert_loans(spark, base, valid_changes(read_feed(spark, source_dir)), store)
    return store.read("loans")


def loans_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The loans as they stood at ``as_of``: only changes ingested by then apply. A
    naive ``as_of`` is read as UTC.

    The time filter is on a raw feed column, so it reaches the Parquet scan."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    feed = read_feed(spark, source_dir).where(F.col("ingested_at") <= F.lit(as_of))
    loans = read_table(spark, extract_path(source_dir, "transactions"), TRANSACTIONS)
    return merge_changes(loans, valid_changes(feed))


def feed_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan addressed by valid changes: count, first and last feed_seq, the last
    op, and how many changes repeat the previous change of that loan."""
    changes = valid_changes(read_feed(spark, source_dir))
    w = Window.partitionBy("transaction_id").orderBy("feed_seq")
    compared = ["op", *[c for c in LOAN_COLUMNS if c != "transaction_id"]]
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    repeat = F.when(F.lag("feed_seq").over(w).isNotNull() & same, 1).otherwise(0)
    flagged = changes.withColumn("_repeat", repeat)
    return flagged.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("feed_seq").alias("first_seq"),
        F.max("feed_seq").alias("last_seq"),
        F.max_by("op", "feed_seq").alias("last_op"),
        F.sum("_repeat").cast("bigint").alias("redelivered"),
    )


# Reference SQL. Validation in SQL: strict patterns, then a cast that must succeed.
VALID_CHANGES_SQL = """
WITH typed AS (
  SELECT feed_seq, ingested_at, upper(trim(op)) AS op, transaction_id, patron_id, book_id,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(transaction_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(transaction_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(transaction_date, '%Y/%m/%d')::DATE END AS tdate,
    CASE WHEN regexp_full_match(trim(costs, ' '), '[+-]?[0-9]+(\\.[0-9]{1,2})?') THEN TRY_CAST(trim(costs, ' ') AS DECIMAL(18,2)) END AS tcosts,
    transaction_type, duration, library_id
  FROM loan_feed),
valid AS (
  SELECT feed_seq, ingested_at, op, transaction_id,
    CASE WHEN op <> 'D' THEN patron_id END AS patron_id, CASE WHEN op <> 'D' THEN book_id END AS book_id,
    CASE WHEN op <> 'D' THEN tdate END AS transaction_date, CASE WHEN op <> 'D' THEN transaction_type END AS transaction_type,
    CASE WHEN op <> 'D' THEN tcosts END AS costs, CASE WHEN op <> 'D' THEN duration END AS duration,
    CASE WHEN op <> 'D' THEN library_id END AS library_id
  FROM typed
  WHERE op IN ('I', 'U', 'D') AND transaction_id IS NOT NULL
    AND (op = 'D' OR (tdate IS NOT NULL AND tcosts IS NOT NULL AND transaction_type IS NOT NULL AND library_id IS NOT NULL)))
"""

LOAN_FEED_INGEST_SQL = VALID_CHANGES_SQL + """
SELECT feed_seq, ingested_at, op, transaction_id, patron_id, book_id, transaction_date, transaction_type, costs, duration, library_id
FROM valid"""

PARSE_DATES_SQL = """
SELECT feed_seq, transaction_date AS date_text,
  CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(transaction_date, '%Y-%m-%d')::DATE
       WHEN regexp_full_match(transaction_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(transaction_date, '%Y/%m/%d')::DATE END AS parsed
FROM loan_feed"""

_MERGE_SQL = """,
latest AS (SELECT * FROM valid_in QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY feed_seq DESC) = 1),
base AS (SELECT DISTINCT * FROM transactions)
SELECT b.* FROM base b WHERE b.transaction_id NOT IN (SELECT transaction_id FROM latest)
UNION ALL
SELECT transaction_id, patron_id, book_id, transaction_date, transaction_type, costs, duration, library_id
FROM latest WHERE op <> 'D'"""

TRANSACTIONS_UPSERT_SQL = VALID_CHANGES_SQL + ", valid_in AS (SELECT * FROM valid)" + _MERGE_SQL

LOANS_AS_OF_SQL = (
    VALID_CHANGES_SQL
    + ", valid_in AS (SELECT * FROM valid WHERE ingested_at <= TIMESTAMPTZ '2026-06-30 23:59:59.999999+00')"
    + _MERGE_SQL
)

FEED_CHANGE_HISTORY_SQL = VALID_CHANGES_SQL + """,
flagged AS (
  SELECT *, CASE WHEN lag(feed_seq) OVER w IS NOT NULL
      AND op IS NOT DISTINCT FROM lag(op) OVER w AND patron_id IS NOT DISTINCT FROM lag(patron_id) OVER w
      AND book_id IS NOT DISTINCT FROM lag(book_id) OVER w AND transaction_date IS NOT DISTINCT FROM lag(transaction_date) OVER w
      AND transaction_type IS NOT DISTINCT FROM lag(transaction_type) OVER w AND costs IS NOT DISTINCT FROM lag(costs) OVER w
      AND duration IS NOT DISTINCT FROM lag(duration) OVER w AND library_id IS NOT DISTINCT FROM lag(library_id) OVER w
    THEN 1 ELSE 0 END AS rep
  FROM valid WINDOW w AS (PARTITION BY transaction_id ORDER BY feed_seq))
SELECT transaction_id, count(*) AS changes, min(feed_seq) AS first_seq, max(feed_seq) AS last_seq,
       arg_max(op, feed_seq) AS last_op, CAST(sum(rep) AS BIGINT) AS redelivered
FROM flagged GROUP BY transaction_id"""


def feed_quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows failing validation, per broken rule: how many, and the first and
    last feed_seq, to trace a bad delivery back to the sender."""
    checked = validated_changes(read_feed(spark, source_dir)).where(F.col("reject_reason").isNotNull())
    return checked.groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("rows"), F.min("feed_seq").alias("first_seq"), F.max("feed_seq").alias("last_seq")
    )


FEED_QUARANTINE_SUMMARY_SQL = """
WITH typed AS (
  SELECT feed_seq, upper(trim(op)) AS op, transaction_id, transaction_type, library_id,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(transaction_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(transaction_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(transaction_date, '%Y/%m/%d')::DATE END AS tdate,
    CASE WHEN regexp_full_match(trim(costs, ' '), '[+-]?[0-9]+(\\.[0-9]{1,2})?') THEN TRY_CAST(trim(costs, ' ') AS DECIMAL(18,2)) END AS tcosts
  FROM loan_feed),
reasons AS (
  SELECT feed_seq, CASE
    WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'op'
    WHEN transaction_id IS NULL THEN 'transaction_id'
    WHEN op = 'D' THEN NULL
    WHEN tdate IS NULL THEN 'transaction_date'
    WHEN tcosts IS NULL THEN 'costs'
    WHEN transaction_type IS NULL THEN 'transaction_type'
    WHEN library_id IS NULL THEN 'library_id' END AS reject_reason
  FROM typed)
SELECT reject_reason, count(*) AS rows, min(feed_seq) AS first_seq, max(feed_seq) AS last_seq
FROM reasons WHERE reject_reason IS NOT NULL GROUP BY reject_reason"""
