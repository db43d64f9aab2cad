"""Applying a change feed to a keyed table: latest change per key wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE = "D"


def apply_changes(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    seq_col: str = "feed_seq",
    op_col: str = "op",
    copies: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``changes`` into ``base``.

    Per key only the change with the largest ``seq_col`` counts: a delete removes the
    row, an insert or update replaces it with the change's values, whether or not the
    key existed. Applying the same changes again, or a prefix and then the rest, gives the
    same result.

    The changes, far fewer than the rows, are reduced first; the base then only loses the
    changed keys, without being sorted or, if the changes are small, shuffled. ``copies``
    names columns whose equality makes base rows copies, of which one stays; null means
    that the base has no copies.
    """
    latest = latest_per_key(changes.where(F.col(key).isNotNull()), key, seq_col)
    kept = base.select(*columns).join(latest.select(key), key, "left_anti")
    if copies is not None:
        kept = kept.dropDuplicates(list(copies))
    return kept.select(*columns).unionByName(latest.where(F.col(op_col) != DELETE).select(*columns))


def latest_per_key(df: DataFrame, key: str, seq_col: str) -> DataFrame:
    """The row with the largest ``seq_col`` per key, as one aggregation."""
    cols = [c for c in df.columns]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(seq_col)).alias("_w"))
    return latest.select(*[F.col(f"_w.{c}").alias(c) for c in cols])
