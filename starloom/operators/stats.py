"""Exact order statistics and ranks that stay distributed under skew.

A window over raw rows puts each partition key in one task, so a hot key (one
library with a third of all loans) becomes one huge sort. These operators first
aggregate to a histogram, one row per (group, value) with its count, and run the
window over the histogram, whose size is bounded by the distinct values rather
than by the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Join condition treating null as equal to null, for grouping keys."""
    return [left[c].eqNullSafe(right[c]) for c in columns]


def lower_median(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str = "median", times: str | None = None) -> DataFrame:
    """Per group: ``n`` (non-null values) and the value at position ceil(n/2) in
    ascending order (the lower median). ``times`` names a column that says how often a
    row counts."""
    hist = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg((F.sum(times) if times else F.count(F.lit(1))).alias("_c"))
    )
    part = Window.partitionBy(*group_cols)
    upto = part.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(upto)).withColumn("n", F.sum("_c").over(part))
    reached = hist.where(F.col("_cum") >= F.ceil(F.col("n") / F.lit(2)))
    return reached.groupBy(*group_cols).agg(F.min(value_col).alias(out_col), F.first("n").alias("n"))


def rank_by_value(
    df: DataFrame, partition_cols: Sequence[str], value_col: str, out_col: str = "rank", max_rank: int | None = None
) -> DataFrame:
    """Add ``rank`` = 1 + the number of rows of the same partition with a larger value,
    so ties share a rank (SQL ``rank()`` in descending order). With ``max_rank`` only
    rows ranked at most that are kept (top-k with ties at the boundary)."""
    hist = df.groupBy(*partition_cols, value_col).agg(F.count(F.lit(1)).alias("_k"))
    before = Window.partitionBy(*partition_cols).orderBy(F.col(value_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    hist = hist.withColumn(out_col, (F.lit(1) + F.coalesce(F.sum("_k").over(before), F.lit(0))).cast("int"))
    if max_rank is not None:
        hist = hist.where(F.col(out_col) <= max_rank)
    hist = hist.select(*[F.col(c).alias(f"_r_{c}") for c in (*partition_cols, value_col)], out_col)
    cond = [df[c].eqNullSafe(hist[f"_r_{c}"]) for c in (*partition_cols, value_col)]
    joined = df.join(hist, cond, "inner")
    return joined.select(*[df[c] for c in df.columns], hist[out_col])
