"""The history of the patron dimension, and a lending fact that follows it.

The patron feed tells when patrons moved, changed their names, joined and left. Each
unbroken run of days on which a patron had one name and place is a version, so a loan
can be reported by what was true on its day, and later changes leave old reports alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.keys import assign_keys
from starloom.plans.feed import utc_date
from starloom.plans.model import LOCATIONS, PATRON_FEED, PATRONS, TRANSACTIONS
from starloom.plans.star import distinct_loans
from starloom.session import scratch_dir
from starloom.sources.extracts import read_sources
from starloom.sources.store import TableStore

PLACE = ("last_name", "city", "state")


def counting_changes(feed: DataFrame) -> DataFrame:
    """Feed rows whose op is insert, update or delete, in any case and with spaces around."""
    return feed.withColumn("op", F.upper(F.trim("op"))).where(F.col("op").isin("I", "U", "D"))


def build_patron_history(patrons: DataFrame, locations: DataFrame, feed: DataFrame) -> DataFrame:
    """(id, patron_id, last_name, city, state, valid_from, valid_to), one row per version.

    A patron's state on a day is what the latest change by the end of the day (UTC) says,
    and before the first change what ``patrons`` says. A deleted patron, or one whose
    location is unknown, has no version. The days are both included, and null where a
    version has no beginning or no end. Only days with changes are kept per patron, so the
    calendar bounds the longest group that is sorted.
    """
    order = F.struct("ingested_at", "feed_seq")
    state = F.struct("last_name", "location_id", (F.col("op") != "D").alias("known"))
    daily = counting_changes(feed).groupBy("patron_id", utc_date("ingested_at").alias("day")).agg(F.max_by(state, order).alias("state"))
    first = patrons.select("patron_id", F.lit(None).cast("date").alias("day"), "last_name", "location_id", F.lit(True).alias("known"))
    days = first.unionByName(daily.select("patron_id", "day", "state.*"))
    places = locations.select("location_id", "city", "state", F.lit(True).alias("placed"))
    there = F.col("known") & F.col("placed").isNotNull()
    days = days.join(places, "location_id", "left").select(
        "patron_id", "day", F.when(there, F.struct(*PLACE)).alias("now")
    )
    by_day = Window.partitionBy("patron_id").orderBy(F.col("day").asc_nulls_first())
    begins = F.row_number().over(by_day) == 1
    runs = days.withColumn("_new", begins | ~F.col("now").eqNullSafe(F.lag("now").over(by_day))).where("_new")
    versions = runs.withColumn("valid_to", F.date_sub(F.lead("day").over(by_day), 1)).where(F.col("now").isNotNull())
    rows = versions.select("patron_id", "now.*", F.col("day").alias("valid_from"), "valid_to")
    return assign_keys(rows, [F.col("patron_id"), F.col("valid_from").asc_nulls_first()])


def attach_versions(loans: DataFrame, history: DataFrame) -> DataFrame:
    """The loans with the version of their patron on the loan day, null if there is none.

    The versions of a patron are gathered into one row, so that loans meet them by an
    equality join that multiplies nothing and whose hot patrons adaptive execution can
    split, where a join on date ranges would compare loans with versions one by one.
    Versions never overlap, so at most one contains the day.
    """
    version = F.struct("valid_from", "valid_to", F.col("id").alias("patron_version"), *PLACE)
    held = history.groupBy("patron_id").agg(F.collect_list(version).alias("_versions"))
    day = F.col("transaction_date")
    valid = F.filter("_versions", lambda v: (v.valid_from.isNull() | (v.valid_from <= day)) & (v.valid_to.isNull() | (v.valid_to >= day)))
    return loans.join(held, "patron_id", "left").withColumn("_version", F.get(valid, F.lit(0))).drop("_versions").select(*loans.columns, "_version.patron_version", *[f"_version.{c}" for c in PLACE])


def publish_patron_history(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    src = read_sources(spark, source_dir, (PATRONS, LOCATIONS, PATRON_FEED))
    history = build_patron_history(src["patrons"], src["locations"], src["patron_feed"])
    store.commit("patron_history", {"patron_history": store.stage("patron_history", history)})
    return store.read("patron_history")


def patron_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dated versions of every patron, written to a fresh store and read back."""
    return publish_patron_history(spark, source_dir, TableStore(spark, scratch_dir(spark, "patron_history")))


def fact_lend_versioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loan with its costs, duration and its patron's version on the loan day."""
    history = patron_history(spark, source_dir)
    loans = distinct_loans(read_sources(spark, source_dir, (TRANSACTIONS,))["transactions"])
    return attach_versions(loans, history).select("transaction_id", "patron_version", *PLACE, "costs", "duration")


# Reference SQL: the state of each patron on every single day of the calendar.
PATRON_HISTORY_SQL = """
WITH changes AS (
  SELECT patron_id, CAST(timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS DATE) AS day, upper(trim(op)) AS op, last_name, location_id, ingested_at, feed_seq
  FROM patron_feed WHERE upper(trim(op)) IN ('I', 'U', 'D')),
bounds AS (SELECT min(day) - 1 AS low, max(day) + 1 AS high FROM changes),
calendar AS (SELECT CAST(unnest(generate_series(low, high, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
touched AS (SELECT patron_id FROM patrons UNION SELECT patron_id FROM changes),
daily AS (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY patron_id, day ORDER BY ingested_at DESC, feed_seq DESC) = 1),
states AS (
  SELECT t.patron_id, c.day,
    CASE WHEN d.patron_id IS NULL THEN p.last_name ELSE d.last_name END AS last_name,
    CASE WHEN d.patron_id IS NULL THEN p.location_id ELSE d.location_id END AS location_id,
    CASE WHEN d.patron_id IS NULL THEN p.patron_id IS NOT NULL ELSE d.op <> 'D' END AS known
  FROM touched t CROSS JOIN calendar c
  ASOF LEFT JOIN daily d ON t.patron_id = d.patron_id AND c.day >= d.day
  LEFT JOIN patrons p ON p.patron_id = t.patron_id),
placed AS (
  SELECT s.patron_id, s.day, s.last_name, l.city, l.state FROM states s JOIN locations l USING (location_id) WHERE s.known),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY patron_id, last_name, city, state ORDER BY day) AS INTEGER) AS run FROM placed)
SELECT patron_id, last_name, city, state,
  CASE WHEN min(day) > (SELECT low FROM bounds) THEN min(day) END AS valid_from,
  CASE WHEN max(day) < (SELECT high FROM bounds) THEN max(day) END AS valid_to
FROM runs GROUP BY patron_id, last_name, city, state, run"""

FACT_LEND_VERSIONED_SQL = f"""
WITH history AS ({PATRON_HISTORY_SQL})
SELECT t.transaction_id, h.last_name, h.city, h.state, t.costs, t.duration
FROM (SELECT DISTINCT * FROM transactions) t LEFT JOIN history h ON t.patron_id = h.patron_id
  AND t.transaction_date >= coalesce(h.valid_from, DATE '0001-01-01') AND t.transaction_date <= coalesce(h.valid_to, DATE '9999-12-31')"""
