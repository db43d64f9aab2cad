"""Resolving natural keys to surrogate ids: canonical keys, key maps and lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_present(columns: Sequence[str]) -> Column:
    """True when none of the columns is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def canonical_keys(dim: DataFrame, match_on: Sequence[str], id_col: str = "id", out_col: str = "id_dim") -> DataFrame:
    """Smallest id per combination of matching attributes.

    Rows with a null matching attribute can never be matched by an equi-join, so they
    are removed before the shuffle.
    """
    present = dim.where(all_present(match_on)) if match_on else dim
    return present.groupBy(*match_on).agg(F.min(id_col).alias(out_col))


def build_key_map(
    source: DataFrame,
    source_key: str,
    dim: DataFrame,
    match_on: Sequence[str],
    id_col: str = "id",
) -> DataFrame:
    """Map each source row to the smallest dimension id with equal attributes.

    ``source`` must already carry the matching attributes under the dimension's column
    names. Nulls never match, so rows with a null attribute are absent. The result is
    (id_alt, id_dim), one row per matched source row.
    """
    canon = canonical_keys(dim, match_on, id_col)
    return source.join(canon, list(match_on), "inner").select(
        F.col(source_key).alias("id_alt"), F.col("id_dim")
    )


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    value: str,
    out_col: str,
    on_missing: str = "null",
    on_ambiguous: str = "error",
) -> DataFrame:
    """Add the dimension value found by equality on ``on`` (child column -> dim column).

    ``on_missing``: "null" keeps unmatched rows with a null value (scalar-subquery
    semantics), "drop" removes them (join semantics). ``on_ambiguous``: "error" fails
    the query when a row that is looked up matches several dimension rows, "min" takes
    the smallest value. The dimension side is first reduced to one row per key by a
    partial aggregation, so the join never multiplies rows.
    """
    if on_missing not in ("null", "drop") or on_ambiguous not in ("error", "min"):
        raise ValueError("on_missing must be null|drop and on_ambiguous error|min")
    dim_keys = list(on.values())
    reduced = dim.groupBy(*dim_keys).agg(
        F.min(value).alias("_lk_value"), F.count(F.lit(1)).alias("_lk_matches")
    )
    reduced = reduced.select(*[F.col(d).alias(f"_lk_{d}") for d in dim_keys], "_lk_value", "_lk_matches")
    cond = [F.col(c) == F.col(f"_lk_{d}") for c, d in on.items()]
    joined = df.join(reduced, cond, "left" if on_missing == "null" else "inner")
    found = F.col("_lk_value")
    if on_ambiguous == "error":
        found = F.when(
            F.col("_lk_matches") > 1,
            F.raise_error(F.concat(F.lit(f"ambiguous lookup of {out_col}: several rows match "), F.to_json(F.struct(*[F.col(c) for c in on])))),
        ).otherwise(found)
    return joined.select(*[F.col(c) for c in df.columns], found.cast("bigint").alias(out_col))
