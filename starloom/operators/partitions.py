"""Shuffles and joins that keep the memory of a task steady as tables grow."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import scratch_dir

ROWS_PER_TASK = 500_000
# About 150 MB in memory for a table of keys.
ROWS_SENT_TO_ALL = 3_000_000


def partitions_for(rows: DataFrame) -> int:
    """How many partitions to shuffle a table into, so that each holds about
    ``ROWS_PER_TASK`` rows or fewer. ``rows`` is counted, so it should be cheap to read.

    Adaptive execution joins partitions by their compressed size, which lets millions of
    narrow rows meet in one task; it leaves a number that is given alone."""
    wanted = ceil(rows.count() / ROWS_PER_TASK)
    # Below the usual number, a join after the shuffle would shuffle once more.
    return max(wanted, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if wanted > 1 else 1


def has_few_rows(rows: DataFrame) -> bool:
    """Whether every task can hold the table beside its own rows."""
    return rows.count() <= ROWS_PER_TASK // 10


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, a table of keys, written to the working folder and read back. Its rows are
    then known when a join with it is planned: if they are few, the other side isn't shuffled."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    return F.broadcast(rows) if rows.count() <= ROWS_SENT_TO_ALL else rows
