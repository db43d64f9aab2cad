"""Dimension builders: denormalising joins, date dimensions and staging maps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_parts


@dataclass(frozen=True)
class Hop:
    """One inner-join step from a child table to a parent table.

    ``on`` pairs child columns with parent columns; ``take`` lists parent columns to
    keep, as (parent column, output name).
    """

    parent: DataFrame
    on: tuple[tuple[str, str], ...]
    take: tuple[tuple[str, str], ...]


def denormalize(child: DataFrame, hops: Sequence[Hop], keep: Sequence[str | Column]) -> DataFrame:
    """Flatten a child table with its parents through inner equi-joins.

    Keys compare with ``==``, so a null or dangling reference drops the child row, as
    an inner join does. Parents are projected to their join keys and the attributes
    taken before joining, so scans read only those columns.
    """
    out = child.alias("c")
    selected = [F.col(f"c.{k}") if isinstance(k, str) else k for k in keep]
    for i, hop in enumerate(hops):
        alias = f"p{i}"
        cols = {p for _, p in hop.on} | {p for p, _ in hop.take}
        parent = hop.parent.select(*sorted(cols)).alias(alias)
        cond = [F.col(f"c.{c}") == F.col(f"{alias}.{p}") for c, p in hop.on]
        out = out.join(parent, cond, "inner")
        selected += [F.col(f"{alias}.{p}").alias(name) for p, name in hop.take]
    return out.select(*selected)


def distinct_days(df: DataFrame, date_col: str) -> DataFrame:
    """One row per distinct calendar day of a date or timestamp column.

    Only the distinct days are shuffled; partial aggregation removes repeats before
    the exchange, so the work is bounded by the calendar, not by the rows.
    """
    return df.select(F.to_date(F.col(date_col)).alias("date")).distinct()


def build_date_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """(date, year, month, day) for each day that occurs in ``date_col``; no calendar
    fill. Key it with ``assign_keys(..., order_by=["date"])``."""
    days = distinct_days(df, date_col)
    return days.select("date", *date_parts("date"))
