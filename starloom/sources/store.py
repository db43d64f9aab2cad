"""A versioned table store on plain Parquet with an append-only commit log.

Every write goes to a fresh folder ``<root>/<table>/<version id>``; nothing is
overwritten or deleted, so a failed or interrupted write never damages what readers
see. A write becomes visible only when a row naming it is appended to the commit
log, itself a Parquet table at ``<root>/_log`` whose appends Spark commits
atomically. A commit may name several tables, which then publish together. Readers
take, per table, the path of the newest commit that names it.

Commits carry increasing version numbers, which order them. This assumes one
writer per store at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version bigint, commit_id string, committed_at timestamp, job string, tables string, info string"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._version: int | None = None  # last committed version, read once

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def stage(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a new, not yet visible folder and return its path."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        return path

    def commit(self, job: str, tables: dict[str, str | None], info: dict | None = None) -> str:
        """Make staged folders visible together by appending one log row; a table
        mapped to None is dropped from what readers see (its files stay)."""
        commit_id = uuid.uuid4().hex
        if self._version is None:
            log = self._log()
            self._version = 0 if log is None else (log.agg(F.max("version")).first()[0] or 0)
        version = self._version + 1
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = (version, commit_id, now, job, json.dumps(tables), json.dumps(info or {}))
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._version = version
        return commit_id

    def _log(self) -> DataFrame | None:
        """The commit log, or None before the first commit (its folder is absent)."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def commits(self, job: str | None = None) -> list[dict]:
        """Commit rows, newest last (a small table: one row per publication)."""
        log = self._log()
        if log is None:
            return []
        if job is not None:
            log = log.where(F.col("job") == job)
        rows = log.orderBy("version").collect()
        return [
            {"commit_id": r.commit_id, "committed_at": r.committed_at, "job": r.job,
             "tables": json.loads(r.tables), "info": json.loads(r.info)}
            for r in rows
        ]

    def current_path(self, name: str) -> str | None:
        """Path of the published version; None if never published or dropped."""
        log = self._log()
        if log is None:
            return None
        tables = F.from_json("tables", "map<string, string>")
        naming = log.where(F.array_contains(F.map_keys(tables), name))
        return naming.agg(F.max_by(F.struct(tables[name].alias("path")), "version").alias("last")).select("last.path").first()[0]

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame | None:
        """The published version of a table, or None if it was never published."""
        path = self.current_path(name)
        return None if path is None else self.spark.read.parquet(path)

    def last_info(self, job: str) -> dict | None:
        log = self._log()
        last = None if log is None else log.where(F.col("job") == job).agg(F.max_by("info", "version")).first()[0]
        return None if last is None else json.loads(last)
