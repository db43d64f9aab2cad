"""Repairing raw extracts so that the star can be built and published from them.

Places and libraries that were registered twice are merged, references to them are
re-pointed, and rows that the dimensions can't hold are set aside. Everything else is
copied as it is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import text_length
from starloom.operators.lookups import all_present
from starloom.operators.partitions import stored
from starloom.plans.model import DIM_BOOK, SOURCES
from starloom.plans.star import read_lending_sources
from starloom.session import scratch_dir
from starloom.sources.extracts import extract_path

PLACE = ("city", "state", "zip_code")


def merged_rows(rows: DataFrame, key: str, same: tuple[str, ...]) -> DataFrame:
    """(key, merged_into) of each row that equals one with a smaller key in all of ``same``.

    Rows with a null among them equal nothing. The smallest keys are aggregated and joined
    back, so that many equal rows are not one task's work.
    """
    present = rows.where(all_present(same)).select(key, *same)
    smallest = present.groupBy(*same).agg(F.min(key).alias("merged_into"))
    return present.join(smallest, list(same)).where(F.col(key) > F.col("merged_into")).select(key, "merged_into")


def repoint(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """References to merged rows moved to the rows that they merged into; ``_moved`` tells."""
    to = merged.select(F.col(merged.columns[0]).alias("_old"), F.col("merged_into").alias("_new"))
    joined = rows.join(to, F.col(column) == F.col("_old"), "left")
    moved = [F.coalesce("_new", column).alias(c) if c == column else F.col(c) for c in rows.columns]
    return joined.select(*moved, F.col("_new").isNotNull().alias("_moved"))


@dataclass
class Repair:
    """Repaired tables, each with ``_reason`` (why a row is set aside, else null) and
    ``_moved``; and per table the rows merged into others."""

    tables: dict[str, DataFrame]
    merged: dict[str, DataFrame]


def repair_tables(src: dict[str, DataFrame]) -> Repair:
    """Merge, re-point and mark rows to set aside.

    Locations merge if they have one city, state and zip code; libraries if they have one
    name in one such place. The smallest id stays. Books are set aside if their title is
    too long for the book dimension; libraries and patrons with a known location if an
    attribute is missing that their dimension requires.
    """
    # The few merged rows are worked out once; all tables that refer to them need them.
    # Stored, their number is known, so that the loans aren't shuffled to meet them.
    places = stored(merged_rows(src["locations"], "location_id", PLACE), "merged_places")
    located = src["locations"].select("location_id", *PLACE, F.lit(True).alias("_placed"))
    library = repoint(src["library"], "location_id", places).join(located, "location_id", "left")
    libraries = stored(merged_rows(library, "library_id", ("name", *PLACE)), "merged_libraries")
    patrons = repoint(src["patrons"], "location_id", places).join(located, "location_id", "left")

    def lacks(*columns: str) -> Column:
        """The first of the columns that is null in a row with a known location."""
        missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"required:{c}")) for c in columns])
        return F.when(F.col("_placed"), missing)

    def without(rows: DataFrame, key: str, merged: DataFrame) -> DataFrame:
        return rows.join(merged.select(key), key, "left_anti")

    longest = DIM_BOOK.max_lengths["title"]
    unmoved = F.lit(False).alias("_moved")
    none = F.lit(None).cast("string").alias("_reason")
    tables = {
        "locations": without(src["locations"], "location_id", places).select("*", unmoved, none),
        "library": without(library, "library_id", libraries).withColumn("_reason", lacks("name", *PLACE)),
        "authors": src["authors"].select("*", unmoved, none),
        "books": src["books"].select("*", unmoved, F.when(text_length("title") > longest, F.lit("too_long:title")).alias("_reason")),
        "patrons": patrons.withColumn("_reason", lacks("city", "state")),
        "transactions": repoint(src["transactions"], "library_id", libraries).withColumn("_reason", none),
    }
    return Repair(tables, {"locations": places, "library": libraries})


def _together(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def repair_sources(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Write the repaired extracts to ``target_dir``, which can then be loaded like any other.

    Beside them lie ``merged`` (table_name, id, merged_into) and ``set_aside`` (table_name,
    reason, row as JSON). Returns a row per table: table_name, rows_read, rows_merged,
    rows_set_aside, rows_repointed, rows_kept. Repairing repaired extracts changes nothing.

    Every table is written once; the counts come from a scan of its references alone.
    """
    repair = repair_tables(read_lending_sources(spark, source_dir))
    merged = [rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("id"), "merged_into") for name, rows in repair.merged.items()]
    _together(merged).write.parquet(f"{target_dir}/merged")
    gone = {row.table_name: row["count"] for row in spark.read.parquet(f"{target_dir}/merged").groupBy("table_name").count().collect()}
    aside, report = [], []
    for spec in SOURCES:
        rows = repair.tables[spec.name]
        rows.where("_reason is null").select(*spec.columns).write.parquet(extract_path(target_dir, spec.name), compression="zstd")
        left = rows.where("_reason is not null")
        aside.append(left.select(F.lit(spec.name).alias("table_name"), F.col("_reason").alias("reason"), F.to_json(F.struct(*spec.columns)).alias("row")))
        kept, lost = F.col("_reason").isNull(), F.lit(gone.get(spec.name, 0)).cast("bigint")
        counts = rows.agg(
            F.count_if(~kept).alias("rows_set_aside"), F.count_if(kept & F.col("_moved")).alias("rows_repointed"), F.count_if(kept).alias("rows_kept")
        )
        report.append(counts.select(
            F.lit(spec.name).alias("table_name"),
            (F.col("rows_kept") + F.col("rows_set_aside") + lost).alias("rows_read"),
            lost.alias("rows_merged"),
            "rows_set_aside",
            "rows_repointed",
            "rows_kept",
        ))
    _together(aside).write.parquet(f"{target_dir}/set_aside")
    return _together(report)


def source_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the six extracts into a fresh folder and count what was done."""
    return repair_sources(spark, source_dir, scratch_dir(spark, "source_repair"))


# Reference SQL: what a repair merges, sets aside, re-points and keeps.
SOURCE_REPAIR_SQL = """
WITH place AS (
  SELECT *, CASE WHEN city IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL THEN min(location_id) OVER (PARTITION BY city, state, zip_code) ELSE location_id END AS into_id FROM locations),
lib AS (
  SELECT l.*, p.location_id IS NOT NULL AS placed, p.into_id, p.city, p.state, p.zip_code,
    l.name IS NOT NULL AND p.city IS NOT NULL AND p.state IS NOT NULL AND p.zip_code IS NOT NULL AS whole
  FROM library l LEFT JOIN place p ON l.location_id = p.location_id),
libs AS (SELECT *, CASE WHEN whole THEN min(library_id) OVER (PARTITION BY whole, name, city, state, zip_code) ELSE library_id END AS into_lib FROM lib),
rows AS (
  SELECT 'locations' AS table_name, into_id <> location_id AS merged, false AS aside, false AS moved FROM place
  UNION ALL SELECT 'library', into_lib <> library_id, placed AND NOT whole, coalesce(into_id <> location_id, false) FROM libs
  UNION ALL SELECT 'authors', false, false, false FROM authors
  UNION ALL SELECT 'books', false, length(title) > 32, false FROM books
  UNION ALL SELECT 'patrons', false, p.location_id IS NOT NULL AND (city IS NULL OR state IS NULL), coalesce(into_id <> p.location_id, false)
    FROM patrons LEFT JOIN place p ON patrons.location_id = p.location_id
  UNION ALL SELECT 'transactions', false, false, coalesce(into_lib <> t.library_id, false) FROM transactions t LEFT JOIN libs ON t.library_id = libs.library_id)
SELECT table_name, count(*) AS rows_read, count(*) FILTER (merged) AS rows_merged, count(*) FILTER (NOT merged AND aside) AS rows_set_aside,
  count(*) FILTER (NOT merged AND NOT aside AND moved) AS rows_repointed, count(*) FILTER (NOT merged AND NOT aside) AS rows_kept
FROM rows GROUP BY table_name"""
