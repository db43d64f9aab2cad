"""Test helpers: a local Spark session, DuckDB views over the same extracts, and
row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
from pyspark.sql import SparkSession

from starloom.session import configure

TABLES = ("locations", "library", "authors", "books", "patrons", "transactions", "loan_feed", "book_feed", "patron_feed", "library_feed")


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("starloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    session = builder.getOrCreate()
    configure(session)
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-ck-"))
    return session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v



def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches_sql(df, con, sql: str):
    """The DataFrame holds exactly the rows of the SQL, as a multiset, in its columns."""
    got = normalise(tuple(r) for r in df.collect())
    rel = con.sql(sql)
    want = normalise(rel.fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
