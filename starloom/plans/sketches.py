"""Approximate aggregates and sampling over the loans.

Distinct counts use HyperLogLog and quantiles the Greenwald-Khanna summary, both
mergeable sketches that Spark combines map-side, so a hot library costs no more than
any other. Heavy hitters are counted exactly per book (a partially aggregated
count) and thresholded against the total from a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.model import TRANSACTIONS
from starloom.plans.star import LOAN_KEYS_WITH_BOOK, distinct_loans
from starloom.sources.extracts import extract_path, read_table

SKETCH_BITS = 14  # 2**14 registers: a relative standard error of about 0.6%
QUANTILE_ACCURACY = 10_000  # relative rank error 1/10000
HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTION = 0.01
DEFAULT_SEED = 42


def _transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, extract_path(source_dir, "transactions"), TRANSACTIONS)


def approx_distinct_patrons_by_library_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct borrowers per library_id and month.

    HyperLogLog sketches merge map-side and keep small sets exactly, so groups of any
    size take the same path. Repeats never change a distinct count, so the raw rows
    are read without deduplication."""
    tx = _transactions(spark, source_dir).where(F.col("patron_id").isNotNull())
    month = [F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")]
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("patron_id", F.lit(SKETCH_BITS)))
    return tx.groupBy("library_id", *month).agg(sketch.cast("double").alias("approx_patrons"))


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of known durations
    per library_id; each returned value is a duration that occurs."""
    loans = distinct_loans(_transactions(spark, source_dir).where(F.col("duration").isNotNull()))
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = loans.groupBy("library_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "library_id", "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_top_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """Books that take at least one percent of all loans with a book_id."""
    loans = distinct_loans(_transactions(spark, source_dir), LOAN_KEYS_WITH_BOOK).where(F.col("book_id").isNotNull())
    total = loans.select(F.count(F.lit(1))).scalar()
    counts = loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= total * F.lit(HEAVY_HITTER_SHARE)).select(
        "book_id", F.col("_n").cast("double").alias("approx_loans")
    )


def bernoulli_keep(fraction: float, seed: int, *cols) -> "F.Column":
    """A repeatable coin flip per row: a hash of the seed and the row's values mapped
    to [0, 1), kept when below ``fraction``. Unlike ``rand`` it does not depend on
    partitioning, so the same seed and input give the same sample on any cluster."""
    h = F.xxhash64(F.lit(seed), *cols)
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return u < F.lit(fraction)


def sample_loans_by_library(
    spark: SparkSession, source_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Each distinct loan kept independently with probability ``fraction``; the
    draw is per row, so every library is sampled at that rate on its own."""
    kept = bernoulli_keep(fraction, seed, *[F.col(c) for c in TRANSACTIONS.columns])
    return distinct_loans(_transactions(spark, source_dir).where(kept))  # copies share their draw
