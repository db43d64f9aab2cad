"""Surrogate keys: dense, repeatable integer ids without a single-partition sort.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id()`` is
sparse and depends on the partitioning. The methods below give ``start, start + 1,
...`` with no gaps.

* ``ordered``: ids follow the order key. The rows are range-partitioned and sorted by
  the key, numbered within their partitions, and the row counts of the preceding
  partitions added. Ids don't depend on how many partitions there are. The sorted rows
  are checkpointed, because range bounds come from sampling and must not change
  between the pass that counts and the pass that numbers.
* ``bounded``: one ordered window over the whole table. Only for tables whose size
  has a proven bound independent of the data volume, such as a date dimension
  (at most one row per calendar day).

The order key should be unique; rows that tie on it should be identical, since which
of them gets which id is then left open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS = "_key_pos"
_PART = "_key_part"
_COUNT = "_key_count"
_OFFSET = "_key_offset"
_LOW_BITS = (1 << 33) - 1


def _columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _offsets(counts: DataFrame) -> DataFrame:
    """Row counts per partition -> rows before each partition.

    ``counts`` holds one row per partition, a number fixed by the plan rather than by
    the data, so the unpartitioned window and the broadcast of the
    result are bounded.
    """
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_PART, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))


def _ordered_keys(df: DataFrame, order: list[Column], key_col: str, start: int) -> DataFrame:
    positioned = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col(_POS), 33)
    # One row per range partition, as zipWithIndex gathers them: a bounded table.
    counts = positioned.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias(_COUNT)).checkpoint(eager=True)
    keyed = positioned.join(F.broadcast(_offsets(counts)), part == F.col(_PART))
    key = F.lit(start) + F.col(_OFFSET) + F.col(_POS).bitwiseAND(F.lit(_LOW_BITS))
    return keyed.select(key.cast("bigint").alias(key_col), *[F.col(c) for c in df.columns])


def assign_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key_col: str = "id",
    start: int = 1,
    method: str = "ordered",
) -> DataFrame:
    """Prepend a dense bigint id column numbered from ``start``.

    See the module docstring for the two methods.
    """
    order = _columns(order_by)
    out_cols = [F.col(c) for c in df.columns]
    if method == "ordered":
        return _ordered_keys(df, order, key_col, start)
    if method == "bounded":
        key = F.lit(start) - 1 + F.row_number().over(Window.orderBy(*order))
        return df.select(key.cast("bigint").alias(key_col), *out_cols)
    raise ValueError(f"unknown key method {method!r}")
