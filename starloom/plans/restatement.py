"""How the loan change feed alters figures that were already reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.merge import DELETE, latest_per_key
from starloom.plans.feed import TRANSACTIONS_UPSERT_SQL, read_feed, valid_changes
from starloom.plans.model import TRANSACTIONS
from starloom.plans.star import distinct_loans
from starloom.sources.extracts import read_sources

CAUSES = ["added", "removed", "moved_in", "moved_out", "corrected"]
CELL = ["library_id", "year", "month"]


def _cell(side: str = "") -> list[Column]:
    date = F.col(f"{side}transaction_date")
    return [F.col(f"{side}library_id").alias("library_id"), F.year(date).alias("year"), F.month(date).alias("month")]


def _effects(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Up to two rows per changed loan: what it does to its old cell and to its new one."""
    latest = latest_per_key(changes, "transaction_id", "feed_seq")
    columns = ["transaction_id", "library_id", "transaction_date", "costs"]
    old = loans.select(*columns).join(latest.select("transaction_id"), "transaction_id", "left_semi").alias("old")
    new = latest.where(F.col("op") != DELETE).select(*columns).alias("new")
    both = old.join(new, F.col("old.transaction_id") == F.col("new.transaction_id"), "full")
    had, has = F.col("old.transaction_id").isNotNull(), F.col("new.transaction_id").isNotNull()
    stays = F.struct(*_cell("old.")).eqNullSafe(F.struct(*_cell("new.")))
    corrected = had & has & stays & ~F.col("old.costs").eqNullSafe(F.col("new.costs"))

    def effect(side: str, sign: int, **causes: Column) -> Column:
        counts = [causes.get(cause, F.lit(False)).cast("bigint").alias(cause) for cause in CAUSES]
        costs = (F.coalesce(f"{side}costs", F.lit(0)) * sign).cast("decimal(18,2)")
        return F.struct(*_cell(side), *counts, costs.alias("costs_change"))

    leaves = effect("old.", -1, removed=had & ~has, moved_out=had & has & ~stays, corrected=corrected)
    enters = effect("new.", 1, added=has & ~had, moved_in=had & has & ~stays)
    sides = F.array_compact(F.array(F.when(had, leaves), F.when(has, enters)))
    return both.select(F.inline(sides))


def restate(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Loans and costs before and after ``changes`` per library and month that they alter.

    A loan is added, removed, moved between cells, or corrected in its costs. Only changed
    loans are compared one by one; the others are summed in the same aggregation, so all
    loans are shuffled as sums per cell. ``loans`` holds each loan once.
    """
    none = [F.lit(0).cast("bigint").alias(cause) for cause in CAUSES]
    reported = loans.select(*_cell(), F.lit(1).cast("bigint").alias("loans"), F.col("costs"), *none, F.lit(0).cast("decimal(18,2)").alias("costs_change"))
    effects = _effects(loans, changes).withColumns({"loans": F.lit(0).cast("bigint"), "costs": F.lit(0).cast("decimal(18,2)")})
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)")
    cells = reported.unionByName(effects).groupBy(*CELL).agg(
        F.sum("loans").alias("loans_before"), *[F.sum(cause).alias(cause) for cause in CAUSES], total("costs").alias("costs_before"), total("costs_change").alias("costs_change")
    )
    return cells.where(" + ".join(CAUSES) + " > 0").select(
        *CELL,
        "loans_before",
        "added",
        "removed",
        "moved_in",
        "moved_out",
        "corrected",
        F.expr("loans_before + added + moved_in - removed - moved_out").alias("loans_after"),
        "costs_before",
        (F.col("costs_before") + F.col("costs_change")).cast("decimal(28,2)").alias("costs_after"),
    )


def loan_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the loan feed changes in the loans and costs reported per library and month."""
    loans = distinct_loans(read_sources(spark, source_dir, (TRANSACTIONS,))["transactions"])
    return restate(loans, valid_changes(read_feed(spark, source_dir)))


LOAN_RESTATEMENT_SQL = f"""
WITH before AS (
  SELECT DISTINCT transaction_id AS id, library_id AS lib, year(transaction_date) AS y, month(transaction_date) AS m, costs FROM transactions
), after AS (
  SELECT transaction_id AS id, library_id AS lib, year(transaction_date) AS y, month(transaction_date) AS m, costs FROM ({TRANSACTIONS_UPSERT_SQL})
), pairs AS (
  SELECT b.id IS NOT NULL AS had, a.id IS NOT NULL AS has, b.lib AS lib0, b.y AS y0, b.m AS m0, b.costs AS c0, a.lib AS lib1, a.y AS y1, a.m AS m1, a.costs AS c1,
         b.lib IS NOT DISTINCT FROM a.lib AND b.y IS NOT DISTINCT FROM a.y AND b.m IS NOT DISTINCT FROM a.m AS stays
  FROM before b FULL JOIN after a ON a.id = b.id
), sides AS (
  SELECT lib0 AS library_id, y0 AS year, m0 AS month, 1 AS b, 0 AS added, (NOT has)::int AS removed, 0 AS moved_in, (has AND NOT stays)::int AS moved_out,
         (has AND stays AND c0 IS DISTINCT FROM c1)::int AS corrected, 0 AS a, c0 AS cb, NULL AS ca FROM pairs WHERE had
  UNION ALL
  SELECT lib1, y1, m1, 0, (NOT had)::int, 0, (had AND NOT stays)::int, 0, 0, 1, NULL, c1 FROM pairs WHERE has
)
SELECT library_id, year, month, sum(b) AS loans_before, sum(added) AS added, sum(removed) AS removed, sum(moved_in) AS moved_in, sum(moved_out) AS moved_out,
       sum(corrected) AS corrected, sum(a) AS loans_after, coalesce(sum(cb), 0) AS costs_before, coalesce(sum(ca), 0) AS costs_after
FROM sides GROUP BY ALL HAVING sum(added + removed + moved_in + moved_out + corrected) > 0
"""
