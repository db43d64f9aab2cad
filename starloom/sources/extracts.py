"""Reading source extracts under their declared schemas (whole-table scans)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.spec import TableSpec

# Columns that record where a row sits in its file, for jobs whose rules depend on
# file order ("an earlier row wins").
FILE_PATH = "_file_path"
ROW_INDEX = "_row_index"


def extract_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, spec: TableSpec, with_file_order: bool = False) -> DataFrame:
    """Read a Parquet extract under the spec's schema, columns in declared order.

    With ``with_file_order`` the file path and the row's index within its file are
    added, taken from Spark's hidden file metadata, so that file order survives the
    parallel scan.
    """
    df = spark.read.schema(spec.ddl).parquet(path)
    cols = [F.col(c) for c in spec.columns]
    if with_file_order:
        cols += [F.col("_metadata.file_path").alias(FILE_PATH), F.col("_metadata.row_index").alias(ROW_INDEX)]
    return df.select(*cols)


def read_sources(spark: SparkSession, source_dir: str, specs, with_file_order: bool = False) -> dict[str, DataFrame]:
    """Read several extracts laid out as ``<source_dir>/<table>.parquet``."""
    return {
        spec.name: read_table(spark, extract_path(source_dir, spec.name), spec, with_file_order)
        for spec in specs
    }
