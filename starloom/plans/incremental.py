"""Bringing a published star up to date with loan changes, without a full rebuild.

The feed changes loans only, so the book, patron and library dimensions and the key
maps keep their rows. Changed loans are resolved through them and published beside the
fact, in a table of their own that readers lay over it; what a refresh writes follows
the feed, not the fact. Ids stay as they are: a fact's id follows from its loan, and a
day that had no loans before takes an id above all others, so no fact is renumbered.

Changes gather until ``fold_changes`` writes them into the fact, or the star is built
anew. The facts equal those of a full rebuild over the changed loans but for the ids of
their dimension rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_parts
from starloom.operators.facts import synthetic_key
from starloom.operators.keys import assign_keys
from starloom.operators.merge import latest_per_key
from starloom.plans.feed import CHANGE_COLUMNS, LOAN_COLUMNS, read_feed, valid_changes
from starloom.plans.loads import CHANGE_TABLES, REASON, add_reason, loaded_sources, publish_star
from starloom.plans.model import TRANSACTIONS
from starloom.plans.repair import repair_sources, repoint
from starloom.plans.star import FACT_KEYS, MEASURES, build_book_key_map, resolve_loans
from starloom.session import scratch_dir
from starloom.sources.store import TableStore

FACT_COLUMNS = ("id", *FACT_KEYS, *MEASURES)


def refresh_star(store: TableStore, changes: DataFrame) -> None:
    """Apply valid loan changes (latest feed_seq per loan wins) to the published star.

    Changes applied before are kept, so the feed may be given whole or in parts, and any
    part of it again. Changed loans obey the rules under which sources are loaded.
    """
    src, before = loaded_sources(store), store.read("loan_changes")
    changes = changes.select(*CHANGE_COLUMNS)
    latest = latest_per_key(changes if before is None else changes.unionByName(before), "transaction_id", "feed_seq").checkpoint(eager=True)
    loans = add_reason(latest.where("op <> 'D'").select(*LOAN_COLUMNS), TRANSACTIONS, src).where(F.col(REASON).isNull()).checkpoint(eager=True)

    unchanged = src["transactions"].select("transaction_id", "transaction_date").join(latest.select("transaction_id"), "transaction_id", "left_anti")
    time = refreshed_days(store, unchanged.select("transaction_date").union(loans.select("transaction_date")))
    maps = [store.read("library_key_map"), build_book_key_map(src, store.read("dim_book")), store.read("patron_key_map")]
    facts = resolve_loans(loans, time, *maps, (*MEASURES, "transaction_id"))
    # A changed loan without a fact has a row too, as it may have had one before.
    rows = latest.select("transaction_id").join(facts, "transaction_id", "left")
    paths = {
        "loan_changes": store.stage("loan_changes", latest),
        "fact_changes": store.stage("fact_changes", rows.select(synthetic_key("transaction_id").alias("id"), *FACT_KEYS, *MEASURES)),
        "dim_time": store.stage("dim_time", time.drop("date")),
    }
    store.commit("star_refresh", paths)


def refreshed_days(store: TableStore, dates: DataFrame) -> DataFrame:
    """(id, date, year, month, day) of the days in ``dates``; those published keep their ids.

    The calendar bounds both sides."""
    days = dates.distinct().withColumnRenamed("transaction_date", "date").checkpoint(eager=True)
    old = store.read("dim_time").select("id", F.make_date("year", "month", "day").alias("date"))
    top = max(store.read(name).agg(F.max("id")).first()[0] or 0 for name in ("dim_book", "dim_time", "dim_patron"))
    new = assign_keys(days.join(old, "date", "left_anti"), ["date"], start=top + 1, method="bounded")
    return old.join(days, "date", "left_semi").select("id", "date").unionByName(new).select("id", "date", *date_parts("date")).checkpoint(eager=True)


def read_fact(store: TableStore) -> DataFrame:
    """The published lending fact with the changes that lie beside it."""
    fact, changes = store.read("fact_lend").select(*FACT_COLUMNS), store.read("fact_changes")
    if changes is None:
        return fact
    return fact.join(changes.select("id"), "id", "left_anti").unionByName(changes.where("t is not null"))


def fold_changes(store: TableStore) -> None:
    """Write the changes into the published fact and loans, once they slow reading down."""
    changes = store.read("loan_changes")
    if changes is None:
        return
    src = loaded_sources(store)
    kept = src["transactions"].join(changes.select("transaction_id"), "transaction_id", "left_anti")
    new = add_reason(changes.where("op <> 'D'").select(*LOAN_COLUMNS), TRANSACTIONS, src).where(F.col(REASON).isNull())
    loans = kept.unionByName(new.select(*LOAN_COLUMNS)).select(*LOAN_COLUMNS)
    paths = {"fact_lend": store.stage("fact_lend", read_fact(store)), "transactions": store.stage("transactions", loans)}
    store.commit("star_fold", paths | dict.fromkeys(CHANGE_TABLES))


def star_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a star from the repaired extracts, apply the loan change feed to it, and
    return the refreshed lending fact (id, t, lib, book, patron, costs, duration)."""
    repaired = scratch_dir(spark, "star_incremental_refresh")
    repair_sources(spark, source_dir, repaired)
    store = TableStore(spark, scratch_dir(spark, "star_incremental_refresh"))
    publish_star(spark, repaired, store)
    # The feed names libraries by the ids they had before the repair.
    merged = spark.read.parquet(f"{repaired}/merged").where("table_name = 'library'").select("id", "merged_into")
    refresh_star(store, repoint(valid_changes(read_feed(spark, source_dir)), "library_id", merged))
    return read_fact(store)
