"""Sharding by weighted rendezvous hashing of stable record keys.

Every shard draws a number for every key, from a hash of the two and the shard's
weight, and the highest draw wins. The draws of the other shards don't change when a
shard is added, so the new shard only takes rows into itself, about its share of all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import assign_keys
from starloom.session import checkpoint_root


def _draw(key: Column, shard: Column | int, weight: Column | float) -> Column:
    """A number that is highest for a shard in proportion to the shard's weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
    return -F.lit(weight) / F.log(uniform)


def _key(key: str | Column) -> Column:
    return F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit("\0"))


def winner(key: str | Column, weights: Sequence[float]) -> Column:
    """(draw, shard) of the shard that holds a key, shards numbered from 0.

    Every null key goes to one and the same shard. A shard of weight 0 gets no rows.
    """
    key = _key(key)
    return F.array_max(
        F.transform(
            F.array(*[F.lit(float(w)) for w in weights]),
            lambda weight, i: F.struct(_draw(key, i, weight).alias("draw"), i.alias("shard")),
        )
    )


def grown(key: str | Column, held: Column, shards: int, weight: float = 1.0) -> Column:
    """The shard of a key once one more shard joins; ``held`` is its present winner."""
    return F.when(_draw(_key(key), shards, float(weight)) > held["draw"], F.lit(shards)).otherwise(held["shard"])


def number_slots(df: DataFrame, shard: str, order_by: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in the order given.

    All rows are numbered in one range-partitioned pass, so a large shard spreads over
    many tasks; only the first number of each shard is sent around. An existing column
    named like ``slot`` is replaced.
    """
    checkpoint_root(df.sparkSession)
    numbered = assign_keys(df.drop(slot), [shard, *order_by], key_col="_number", start=0)
    first = numbered.groupBy(F.col(shard).alias("_shard")).agg(F.min("_number").alias("_first"))
    joined = numbered.join(F.broadcast(first), F.col(shard).eqNullSafe(F.col("_shard")))
    return joined.withColumn(slot, F.col("_number") - F.col("_first")).drop("_number", "_shard", "_first")
