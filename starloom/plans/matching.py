"""Fuzzy matching of people and places: normalised keys, duplicates and clusters.

Text is compared in its matching form (``starloom.functions.text.normalize_text``):
Unicode NFC, trimmed, inner white space collapsed, lower-cased. Key maps normalise each
distinct spelling once, however many rows have it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import normalize_text
from starloom.operators.graph import connected_components, group_links
from starloom.operators.lookups import all_present
from starloom.plans.model import LOCATIONS, PATRONS
from starloom.plans.star import (
    LIBRARY_MATCH,
    PATRON_MATCH,
    build_class_dimensions,
    build_dim_library,
    library_rows,
    read_lending_sources,
)
from starloom.sources.extracts import extract_path, read_table


def _normalised(df: DataFrame, cols) -> DataFrame:
    return df.select("*", *[normalize_text(c).alias(f"n_{c}") for c in cols])


def _smallest_ids(rows: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """Each distinct spelling of ``cols``, as written, with the smallest id of all rows
    that equal it after normalisation; rows with a null among them are left out."""
    spellings = rows.where(all_present(cols)).groupBy(*cols).agg(F.min(id_col).alias("_id"))
    norm = _normalised(spellings, cols).checkpoint(eager=True)
    keys = [f"n_{c}" for c in cols]
    return norm.join(norm.groupBy(*keys).agg(F.min("_id").alias(id_col)), keys).select(*cols, id_col)


def location_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations that are the same place written differently, each with the smallest
    location_id of its group as canonical id (groups of two or more only)."""
    locs = read_table(spark, extract_path(source_dir, "locations"), LOCATIONS)
    cols = ("city", "state", "zip_code")
    norm = _normalised(locs.where(all_present(cols)), cols)
    keys = [f"n_{c}" for c in cols]
    groups = norm.groupBy(*keys).agg(F.min("location_id").alias("canonical_id"), F.count(F.lit(1)).alias("_n"))
    return norm.join(groups.where(F.col("_n") > 1), keys).select("location_id", "canonical_id")


def patron_key_map_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each patron to the smallest patron dimension id whose last name, city and
    state equal its own after normalisation; null never matches."""
    stage = build_class_dimensions(read_lending_sources(spark, source_dir)).patron_stage
    ids = _smallest_ids(stage, PATRON_MATCH, "id_dim")
    return stage.select("id_alt", *PATRON_MATCH).join(ids, list(PATRON_MATCH)).select("id_alt", "id_dim")


def patron_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of patrons that are probably one person: linked when they share a
    location and either an equal (last name, first name) or an equal street address,
    transitively. One row per patron in a cluster of two or more."""
    patrons = read_table(spark, extract_path(source_dir, "patrons"), PATRONS)
    cols = ("last_name", "first_name", "street_address")
    norm = _normalised(patrons.where(F.col("location_id").isNotNull() & F.col("patron_id").isNotNull()), cols)
    by_name = norm.where(F.col("n_last_name").isNotNull() & F.col("n_first_name").isNotNull()).select(
        "patron_id", F.struct(F.lit("name").alias("kind"), "location_id", F.col("n_last_name").alias("a"), F.col("n_first_name").alias("b")).alias("grp")
    )
    by_address = norm.where(F.col("n_street_address").isNotNull()).select(
        "patron_id", F.struct(F.lit("address").alias("kind"), "location_id", F.col("n_street_address").alias("a"), F.lit(None).cast("string").alias("b")).alias("grp")
    )
    members = by_name.unionByName(by_address)
    comps = connected_components(group_links(members, "patron_id", "grp"), "node", "other").checkpoint(eager=True)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").where(F.col("cluster_size") > 1).select(
        F.col("node").alias("patron_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def library_key_map_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each library to the smallest library dimension id whose name, city, state
    and zip code equal its own after normalisation; null never matches. Catches
    libraries registered twice with case, space or Unicode variants of the name."""
    src = read_lending_sources(spark, source_dir)
    ids = _smallest_ids(build_dim_library(src), LIBRARY_MATCH, "id")
    rows = library_rows(src["library"], src["locations"])
    return rows.join(ids, list(LIBRARY_MATCH)).select(F.col("library_id").alias("id_alt"), F.col("id").alias("id_dim"))
