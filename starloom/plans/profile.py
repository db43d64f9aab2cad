"""A profile of every column of the raw extracts and feeds, taken before modelling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.partitions import partitions_for
from starloom.plans.model import BOOK_FEED, LIBRARY_FEED, LOAN_FEED, PATRON_FEED, SOURCES
from starloom.sources.extracts import read_sources
from starloom.spec import TableSpec

PROFILED = (*SOURCES, LOAN_FEED, BOOK_FEED, PATRON_FEED, LIBRARY_FEED)


def _as_text(value: Column, kind: str) -> Column:
    """A value as text, different values as different texts; instants in UTC."""
    if kind != "timestamp":
        return value.cast("string")
    text = F.convert_timezone(None, F.lit("UTC"), value.cast("timestamp_ntz")).cast("string")
    return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def _ranges(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Counts, range and text lengths per column, from one pass without a shuffle of rows."""
    columns = []
    for name, kind in spec.fields:
        length = F.length(name) if kind == "string" else F.lit(None).cast("int")
        columns.append(
            F.struct(
                F.lit(spec.name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(name).isNull()).alias("null_count"),
                _as_text(F.min(name), kind).alias("min_value"),
                _as_text(F.max(name), kind).alias("max_value"),
                F.min(length).alias("min_length"),
                F.max(length).alias("max_length"),
            )
        )
    return table.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def _values(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Every value that is not null, beside its table and column."""
    cells = [F.struct(F.lit(name).alias("column_name"), _as_text(F.col(name), kind).alias("value")) for name, kind in spec.fields]
    return table.select(F.lit(spec.name).alias("table_name"), F.inline(F.array(*cells))).where("value is not null")


def _tops(value: Column) -> list[Column]:
    """How many values there are, and the most frequent one with its count ``n``."""
    return [F.count(F.lit(1)).alias("distinct_count"), F.max(F.struct("n", value.alias("value"))).alias("top")]


def _column_tops(table: DataFrame, spec: TableSpec, name: str, kind: str, partitions: int) -> DataFrame:
    """The same for one column of a large table, counted in its own type and never sorted."""
    if name in spec.key:
        # Keys hardly repeat: counting them before the shuffle would fill memory and drop nothing.
        table = table.repartition(partitions, name)
    counted = table.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("n"))
    return counted.agg(*_tops(_as_text(F.col(name), kind))).select(F.lit(spec.name).alias("table_name"), F.lit(name).alias("column_name"), "*")


def profile(tables: dict[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """One row per column of each table: gaps, distinct values, range, lengths, top value.

    Values are counted exactly. Those of small tables share one shuffle; each column of a
    large table has its own, so that a task holds the values of one column at a time. All
    but keys are counted before they are shuffled, so neither a constant column nor a hot
    value loads one task. Of equally frequent values the one last in code point order is
    the top value.
    """
    ranges = reduce(DataFrame.unionByName, [_ranges(tables[spec.name], spec) for spec in specs])
    column = ["table_name", "column_name"]
    small, found = [], []
    for spec in specs:
        table = tables[spec.name]
        if (partitions := partitions_for(table)) == 1:
            small.append(_values(table, spec))
        else:
            found += [_column_tops(table, spec, name, kind, partitions) for name, kind in spec.fields]
    if small:
        counted = reduce(DataFrame.unionByName, small).groupBy(*column, "value").agg(F.count(F.lit(1)).alias("n"))
        found.append(counted.groupBy(*column).agg(*_tops(F.col("value"))))
    tops = reduce(DataFrame.unionByName, found)
    return ranges.join(tops, column, "left").select(
        *column,
        "row_count",
        "null_count",
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
        F.coalesce("top.n", F.lit(0)).alias("top_count"),
        F.col("top.value").alias("top_value"),
        "min_value",
        "max_value",
        "min_length",
        "max_length",
    )


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the columns of all extracts and change feeds."""
    return profile(read_sources(spark, source_dir, PROFILED), PROFILED)


def _column_sql(table: str, name: str, kind: str) -> str:
    text = "strftime({}, '%Y-%m-%d %H:%M:%S.%f')" if kind == "timestamp" else "{}::varchar"
    lengths = f"min(length({name})), max(length({name}))" if kind == "string" else "NULL::int, NULL::int"
    top = f"FROM {table} WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {text.format(name)} DESC LIMIT 1"
    return (
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count, "
        f"count(DISTINCT {name}) AS distinct_count, coalesce((SELECT count(*) {top}), 0) AS top_count, (SELECT {text.format(name)} {top}) AS top_value, "
        f"{text.format(f'min({name})')} AS min_value, {text.format(f'max({name})')} AS max_value, {lengths} FROM {table}"
    )


SOURCE_PROFILE_SQL = " UNION ALL ".join(_column_sql(spec.name, name, kind) for spec in PROFILED for name, kind in spec.fields)
