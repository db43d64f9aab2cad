"""How libraries circulate: items out at once, and loans to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.model import TRANSACTIONS
from starloom.plans.star import distinct_loans
from starloom.session import scratch_dir
from starloom.sources.extracts import read_sources
from starloom.sources.store import TableStore


def _loans(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_loans(read_sources(spark, source_dir, (TRANSACTIONS,))["transactions"])


def items_out(loans: DataFrame, last_day: object) -> DataFrame:
    """Per library and month with an item out: item_days, peak_out and its first day.

    A loan is out from its day to ``duration`` days later, both included, or to
    ``last_day`` if it is open (no duration) or would end later; with a negative duration
    it is never out. The loans are not spread over their days: each adds one item on its
    first day and takes one away after its last. These changes are summed per library and
    day, so that what is swept in order is bounded by the calendar, however busy a library
    is. Between two changes the number out stays the same; such a stretch is cut where
    months end.
    """
    start, last = F.col("transaction_date"), F.lit(last_day).cast("date")
    left = F.datediff(last, start)
    length = F.least(F.coalesce("duration", left), left).cast("int")
    out = loans.where(F.coalesce("duration", F.lit(0)) >= 0)
    steps = F.array(
        F.struct(start.alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add(start, length + 1).alias("day"), F.lit(-1).alias("step")),
    )
    changes = out.select("library_id", F.explode(steps).alias("s")).groupBy("library_id", "s.day").agg(F.sum("s.step").alias("step"))
    by_day = Window.partitionBy("library_id").orderBy("day")
    swept = changes.select(
        "library_id", "day", F.sum("step").over(by_day).alias("out"), F.date_sub(F.lead("day").over(by_day), 1).alias("until")
    ).where("out > 0")
    month = F.explode(F.sequence(F.trunc("day", "month"), F.trunc("until", "month"), F.expr("interval 1 month")))
    parts = swept.withColumn("month", month).select(
        "library_id", "month", "out", F.greatest("day", "month").alias("day"), F.least("until", F.last_day("month")).alias("until")
    )
    # The largest number and of its days the first.
    peak = F.max(F.struct("out", (-F.unix_date("day")).alias("back"), "day"))
    months = parts.groupBy("library_id", "month").agg(
        F.sum(F.col("out") * (F.datediff("until", "day") + 1)).alias("item_days"), peak.alias("peak")
    )
    return months.select(
        "library_id", F.year("month").alias("year"), F.month("month").alias("month"), "item_days", F.col("peak.out").alias("peak_out"), F.col("peak.day").alias("peak_day")
    )


def library_items_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items out at once per library and month, up to the latest loan day of all."""
    last_day = read_sources(spark, source_dir, (TRANSACTIONS,))["transactions"].agg(F.max("transaction_date")).first()[0]
    return items_out(_loans(spark, source_dir), last_day)


# -- forecast -------------------------------------------------------------------------

#: Weight of a year's loans against those of the year after it.
FADE = 0.85
#: Years whose months show the course of a year.
SEASON_YEARS = 3


def monthly_loans(loans: DataFrame) -> DataFrame:
    """Loans per library and month, months numbered from year 0 on; at most one row per
    library and calendar month, which is all that the forecast works on."""
    month = F.year("transaction_date") * 12 + F.month("transaction_date") - 1
    return loans.groupBy("library_id", month.alias("month")).agg(F.count(F.lit(1)).alias("loans"))


def forecast_year(monthly: DataFrame, first_month: int) -> DataFrame:
    """(library_id, month, forecast) for twelve months, learned from the months before.

    A library's share of all loans is the mean over the years since its first loan, later
    years weighing more. It takes this share of the loans to expect of all libraries
    together: those of the latest year, changed by as much as they had changed against the
    year before, and spread over the months as in recent years. Single libraries have too
    few loans to show a trend or a season of their own.
    """
    ago = F.floor((F.lit(first_month - 1) - F.col("month")) / 12)
    past = monthly.where(F.col("month") < first_month).withColumn("ago", ago)
    # One row per year, and one per calendar month.
    years = past.groupBy("ago").agg(F.sum("loans").alias("all_loans"))
    yearly = {row["ago"]: row.all_loans for row in years.collect()}
    season = past.where(F.col("ago") < SEASON_YEARS).groupBy((F.col("month") % 12).alias("m")).agg(F.sum("loans").alias("n"))
    counts = {row.m: row.n for row in season.collect()}
    size = yearly.get(0, 0) * (yearly.get(0, 0) / yearly[1] if yearly.get(1) else 1.0)
    # One loan more in each month keeps months possible that a short history lacks.
    course = [(counts.get(m, 0) + 1) / (sum(counts.values()) + 12) for m in range(12)]

    weight = F.pow(F.lit(FADE), F.col("ago"))
    shares = past.groupBy("library_id", "ago").agg(F.sum("loans").alias("loans")).join(F.broadcast(years), "ago")
    level = F.sum(weight * F.col("loans") / F.col("all_loans")) / ((1 - F.pow(F.lit(FADE), F.max("ago") + 1)) / (1 - FADE))
    months = F.explode(F.sequence(F.lit(first_month), F.lit(first_month + 11))).alias("month")
    levels = shares.groupBy("library_id").agg(level.alias("level")).select("library_id", "level", months)
    spread = F.array(*[F.lit(x * size) for x in course])
    return levels.select("library_id", "month", (F.col("level") * F.get(spread, F.col("month") % 12)).alias("forecast"))


def forecast_errors(monthly: DataFrame, forecast: DataFrame) -> dict[str, float]:
    """Absolute errors summed over a forecast's rows: of the forecast, and of repeating each
    library's loans of the same month one year earlier."""
    before = monthly.select("library_id", (F.col("month") + 12).alias("month"), F.col("loans").alias("before"))
    rows = forecast.join(monthly, ["library_id", "month"], "left").join(before, ["library_id", "month"], "left").na.fill(0, ["loans", "before"])
    sums = rows.agg(F.sum(F.abs(F.col("forecast") - F.col("loans"))).alias("own"), F.sum(F.abs(F.col("before") - F.col("loans"))).alias("repeating")).first()
    return {"error": float(sums.own or 0), "error_of_repeating": float(sums.repeating or 0)}


def publish_forecast(loans: DataFrame, store: TableStore) -> DataFrame:
    """Forecast the year after the latest month, and the latest year from what came before.

    Both cover the libraries that had loans before the latest year. The errors over the
    latest year are published with the forecast, as the commit's info.
    """
    monthly = monthly_loans(loans).checkpoint(eager=True)
    last = monthly.agg(F.max("month")).first()[0]
    if last is None:
        return store.spark.createDataFrame([], "library_id bigint, year int, month int, in_check boolean, forecast double")
    check = forecast_year(monthly, last - 11).checkpoint(eager=True)
    coming = forecast_year(monthly, last + 1).join(check.select("library_id").distinct(), "library_id", "left_semi")
    both = check.withColumn("in_check", F.lit(True)).unionByName(coming.withColumn("in_check", F.lit(False)))
    rows = both.select("library_id", F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).cast("int").alias("month"), "in_check", "forecast")
    store.commit("library_loan_forecast", {"library_loan_forecast": store.stage("library_loan_forecast", rows)}, forecast_errors(monthly, check))
    return store.read("library_loan_forecast")


def library_loan_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each library's monthly loans of the coming year, and of the latest one as a check."""
    return publish_forecast(_loans(spark, source_dir), TableStore(spark, scratch_dir(spark, "library_loan_forecast")))


# Reference SQL: every loan on each of its days.
LIBRARY_ITEMS_OUT_SQL = """
WITH loans AS (SELECT DISTINCT * FROM transactions), bound AS (SELECT max(transaction_date) AS last FROM transactions),
days AS (
  SELECT library_id, CAST(unnest(generate_series(transaction_date, CAST(least(transaction_date + CAST(coalesce(duration, 99999) AS INTEGER), last) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM loans, bound WHERE coalesce(duration, 0) >= 0),
daily AS (SELECT library_id, day, count(*) AS n FROM days GROUP BY ALL)
SELECT library_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, CAST(sum(n) AS BIGINT) AS item_days, max(n) AS peak_out, min(day) FILTER (n = top) AS peak_day
FROM (SELECT *, max(n) OVER (PARTITION BY library_id, year(day), month(day)) AS top FROM daily) GROUP BY ALL"""
