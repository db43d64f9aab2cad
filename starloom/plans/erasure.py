"""Erasing the personal data of patrons who were deleted, while their loans stay countable."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import assign_keys
from starloom.operators.merge import DELETE
from starloom.plans.model import LOAN_FEED, LOCATIONS, PATRON_FEED, PATRONS, TRANSACTIONS
from starloom.session import checkpoint_root, scratch_dir
from starloom.sources.extracts import read_sources
from starloom.sources.store import TableStore

CLEANED = (PATRONS, PATRON_FEED, TRANSACTIONS, LOAN_FEED)


def deleted_patrons(feed: DataFrame) -> DataFrame:
    """Ids of the patrons whose latest change, by ingestion time and then number, is a delete."""
    changes = feed.select("patron_id", F.upper(F.trim("op")).alias("op"), F.struct("ingested_at", "feed_seq").alias("at"))
    known = changes.where(F.col("op").isin("I", "U", DELETE) & F.col("patron_id").isNotNull())
    return known.groupBy("patron_id").agg(F.max_by("op", "at").alias("op")).where(F.col("op") == DELETE).select("patron_id")


def erase_patrons(tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Publish patrons, loans and both feeds without deleted patrons; report the changes.

    A nameless stand-in per location takes over the loans of the patrons removed there, so
    reports by time and place stay the same. Loans of patrons without a known location lose
    their patron. The four tables are published by one commit, and nothing is changed in
    place: a run that stops leaves the last published tables, and can be repeated. What is
    kept between the steps holds ids only, no names or addresses.
    """
    checkpoint_root(store.spark)
    erased = deleted_patrons(tables["patron_feed"]).checkpoint(eager=True)
    top = reduce(DataFrame.union, [tables[spec.name].agg(F.max("patron_id").alias("top")) for spec in CLEANED]).agg(F.max("top")).first()[0] or 0

    # A patron id held by rows of several locations goes to the smallest of them.
    removed = tables["patrons"].select("patron_id", "location_id").join(erased, "patron_id", "left_semi")
    placed = removed.join(tables["locations"], "location_id", "left_semi")
    stand_ins = assign_keys(placed.select("location_id").distinct(), ["location_id"], "stand_in", start=top + 1)
    homes = placed.groupBy("patron_id").agg(F.min("location_id").alias("location_id")).join(stand_ins, "location_id")
    moves = erased.join(homes, "patron_id", "left").select(F.col("patron_id").alias("_erased"), "stand_in").checkpoint(eager=True)

    def without_erased(table: DataFrame) -> DataFrame:
        return table.join(erased, "patron_id", "left_anti").select(*table.columns)

    def repointed(table: DataFrame) -> DataFrame:
        patron = F.when(F.col("_erased").isNotNull(), F.col("stand_in")).otherwise(F.col("patron_id"))
        joined = table.join(moves, F.col("patron_id") == F.col("_erased"), "left")
        return joined.select(*[patron.alias(c) if c == "patron_id" else F.col(c) for c in table.columns])

    nameless = stand_ins.select(F.col("stand_in").alias("patron_id"), F.lit("").alias("last_name"), "location_id")
    cleaned = {
        "patrons": without_erased(tables["patrons"]).unionByName(nameless, allowMissingColumns=True),
        "patron_feed": without_erased(tables["patron_feed"]),
        "transactions": repointed(tables["transactions"]),
        "loan_feed": repointed(tables["loan_feed"]),
    }
    store.commit("patron_erasure", {name: store.stage(name, table) for name, table in cleaned.items()})
    return reduce(DataFrame.unionByName, [_report(name, tables[name], store.read(name), top) for name in cleaned])


def _report(name: str, before: DataFrame, after: DataFrame, top: int) -> DataFrame:
    """What changed in a table; the ids of stand-ins are the ones above ``top``."""
    is_null, is_new = F.col("patron_id").isNull().cast("bigint"), F.coalesce(F.col("patron_id") > top, F.lit(False)).cast("bigint")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = before.select(one.alias("read"), none.alias("written"), none.alias("new"), (-is_null).alias("cleared")).unionByName(
        after.select(none.alias("read"), one.alias("written"), is_new.alias("new"), is_null.alias("cleared"))
    )
    total = lambda column: F.coalesce(F.sum(column), none)
    added = total("new") if name == "patrons" else none
    return both.agg(
        F.lit(name).alias("table_name"),
        total("read").alias("rows_read"),
        (total("read") + added - total("written")).alias("rows_removed"),
        added.alias("rows_added"),
        (total("new") - added).alias("rows_repointed"),
        total("cleared").alias("rows_cleared"),
    )


def patron_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase deleted patrons from the extracts into a fresh store; one row per table."""
    store = TableStore(spark, scratch_dir(spark, "patron_erasure"))
    return erase_patrons(read_sources(spark, source_dir, (LOCATIONS, *CLEANED)), store)


PATRON_ERASURE_SQL = """
WITH changes AS (
  SELECT patron_id, upper(trim(op)) AS op, row_number() OVER (PARTITION BY patron_id ORDER BY ingested_at DESC NULLS LAST, feed_seq DESC NULLS LAST) AS place
  FROM patron_feed WHERE upper(trim(op)) IN ('I', 'U', 'D') AND patron_id IS NOT NULL
), erased AS (
  SELECT patron_id FROM changes WHERE place = 1 AND op = 'D'
), placed AS (
  SELECT patron_id, location_id FROM patrons
  WHERE patron_id IN (SELECT patron_id FROM erased) AND location_id IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
), loans AS (
  SELECT 'transactions' AS table_name, patron_id FROM transactions UNION ALL SELECT 'loan_feed', patron_id FROM loan_feed
)
SELECT 'patrons' AS table_name, count(*) AS rows_read, count(e.patron_id) AS rows_removed, (SELECT count(DISTINCT location_id) FROM placed) AS rows_added,
       0 AS rows_repointed, 0 AS rows_cleared
FROM patrons LEFT JOIN erased e USING (patron_id)
UNION ALL
SELECT 'patron_feed', count(*), count(e.patron_id), 0, 0, 0 FROM patron_feed LEFT JOIN erased e USING (patron_id)
UNION ALL
SELECT table_name, count(*), 0, 0, count(p.patron_id), count(e.patron_id) - count(p.patron_id)
FROM loans LEFT JOIN erased e USING (patron_id) LEFT JOIN (SELECT DISTINCT patron_id FROM placed) p USING (patron_id) GROUP BY table_name
"""
