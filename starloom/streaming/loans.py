"""Streaming loan jobs: deduplication, running aggregates, fact appends and the
change feed, each restartable from its checkpoint without losing or repeating rows.

Sources are Parquet folders read as file streams (files in arrival order, rows in
file order). Append-only results go through Spark's own Parquet sink, whose readers see
every micro-batch exactly once. Running aggregates are written as updates: a row holds
the whole total of its key after a batch, and readers take the newest row per key, so a
batch that is written again after a failure changes nothing.

"An exact repeat counts once, however much later it arrives" needs the set of seen
loan ids for ever, so deduplication keeps unbounded keyed state; on a cluster use
the RocksDB state store (set by ``configure_state_store``), which spills state to
local disk and checkpoints it to the shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import week_start
from starloom.operators.merge import DELETE
from starloom.plans import model
from starloom.plans.feed import LOAN_COLUMNS, VALID_CHANGES_SQL, utc_date, validated_changes
from starloom.plans.star import FACT_KEYS, MEASURES, build_star, read_lending_sources
from starloom.session import scratch_dir
from starloom.sources.extracts import extract_path, read_table
from starloom.sources.store import TableStore

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already chose one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_stream(spark: SparkSession, folder: str, spec, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A Parquet folder as a stream under the spec's schema; ``file_glob`` picks the
    table's files when several tables share the folder."""
    reader = spark.readStream.schema(spec.ddl)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def append_new(stream: DataFrame, store: TableStore, job: str, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Append all that is new in ``stream`` to a table, stop, and return the table.

    Progress lives in the job's checkpoint, so a later call continues where this one
    ended."""
    spark, path = stream.sparkSession, f"{store.root}/{job}/{table}"
    # A folder to read even if nothing ever arrives.
    spark.createDataFrame([], stream.schema).write.mode("ignore").parquet(path)
    query = (
        stream.writeStream.format("parquet").partitionBy(*partition_by)
        .option("path", path)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{job}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(path)


def update_totals(totals: DataFrame, keys: Sequence[str], store: TableStore, job: str) -> DataFrame:
    """Bring the running totals of a stream up to date and return them, one row per key."""
    spark, path = totals.sparkSession, f"{store.root}/{job}/updates"
    numbered = totals.withColumn("_batch", F.lit(0).cast("bigint"))
    spark.createDataFrame([], numbered.schema).write.mode("ignore").parquet(path)

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    query = (
        totals.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{job}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    values = [c for c in totals.columns if c not in keys]
    updates = spark.read.schema(numbered.schema).parquet(path)
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_now"))
    return latest.select(*keys, *[F.col(f"_now.{c}").alias(c) for c in values])


def dedup_loans(stream: DataFrame) -> DataFrame:
    """Keep the first arrival of every loan id (copies are identical rows)."""
    return stream.dropDuplicates(["transaction_id"])


# -- jobs ------------------------------------------------------------------------------


def run_loans_dedup(stream: DataFrame, store: TableStore) -> DataFrame:
    """Append each loan once to the clean loans table."""
    return append_new(dedup_loans(stream), store, "stream_loans_dedup", "loans")


def _loans_and_costs(loans: DataFrame, *keys: str) -> DataFrame:
    return loans.groupBy(*keys).agg(F.count(F.lit(1)).alias("loans"), F.sum("costs").cast("decimal(28,2)").alias("total_costs"))


def run_daily_library_counts(stream: DataFrame, store: TableStore) -> DataFrame:
    """Loans and fees per (day, library), late loans counted in their own day."""
    keys = ("transaction_date", "library_id")
    return update_totals(_loans_and_costs(dedup_loans(stream), *keys), keys, store, "stream_daily_library_counts")


def run_weekly_costs(stream: DataFrame, store: TableStore) -> DataFrame:
    """Loans and fees per (Monday-start week of the loan date, library)."""
    keys = ("week_start", "library_id")
    loans = dedup_loans(stream).withColumn("week_start", week_start("transaction_date"))
    return update_totals(_loans_and_costs(loans, *keys), keys, store, "stream_weekly_costs")


def _key_maps(src: dict[str, DataFrame], store: TableStore) -> dict[str, DataFrame]:
    """Source key -> dimension id, per fact key, as published before the stream first
    started; a restart reuses them."""
    sources = {"book": "book_id", "lib": "library_id", "patron": "patron_id", "t": "transaction_date"}
    if not store.exists("stream_key_map_t"):
        star = build_star(src)
        built = {"book": star.book_key_map, "lib": star.library_key_map, "patron": star.patron_key_map}
        built = {key: df.select(F.col("id_alt").alias(sources[key]), F.col("id_dim").alias(key)) for key, df in built.items()}
        built["t"] = star.dims.time_keyed.select(F.col("date").alias(sources["t"]), F.col("id").alias("t"))
        store.commit("star_maps", {f"stream_key_map_{key}": store.stage(f"stream_key_map_{key}", df) for key, df in built.items()})
    maps = {key: store.read(f"stream_key_map_{key}") for key in sources}
    # At most one row per calendar day.
    return maps | {"t": F.broadcast(maps["t"])}


def run_fact_append(src: dict[str, DataFrame], stream: DataFrame, store: TableStore) -> DataFrame:
    """Resolve streaming loans against dimensions published before the stream
    starts and append them to the fact.

    Loans that don't resolve are set aside in the same table, below ``resolved=false``,
    with the first key that failed (``reason``) and the whole loan."""
    loans = dedup_loans(stream)
    reason = F.lit(None).cast("string")
    names = {"book": "book", "lib": "library", "patron": "patron", "t": "time"}
    for key, ids in _key_maps(src, store).items():
        source = ids.columns[0]
        ids = ids.withColumnRenamed(source, f"_{key}")
        loans = loans.join(ids, F.col(source) == F.col(f"_{key}"), "left")
        reason = F.coalesce(reason, F.when(F.col(key).isNull(), F.lit(names[key])))
    loan = F.when(reason.isNotNull(), F.struct(*model.TRANSACTIONS.columns))
    rows = loans.select(*FACT_KEYS, *MEASURES, reason.alias("reason"), loan.alias("loan"), reason.isNull().alias("resolved"))
    out = append_new(rows, store, "stream_fact_append", "fact_lend", ["resolved"])
    return out.where("resolved").select(*FACT_KEYS, *MEASURES)


def run_feed_upsert(base: DataFrame, feed_stream: DataFrame, store: TableStore) -> DataFrame:
    """Validate changes as they arrive, quarantine bad ones and merge valid ones into
    the loans table, the largest feed_seq per loan winning across and within
    micro-batches.

    The stream appends changes below the number of the run, valid and rejected ones
    apart. When it has caught up, the changes since the last merge are merged into the
    published loans in one aggregation, and published with the number of the run. A run
    that stops before that leaves its changes to the next one, which has the same number.

    The published table ``loans_merged`` also keeps each loan's last feed_seq, and deleted
    loans, so that an older change that arrives in a later run doesn't win."""
    job = "stream_feed_upsert"
    run = (store.last_info(job) or {"run": 0})["run"] + 1
    checked = validated_changes(feed_stream).withColumn("accepted", F.col("reject_reason").isNull())
    checked = checked.withColumn("raw", F.when(~F.col("accepted"), F.col("raw"))).withColumn("run", F.lit(run))
    changes = append_new(checked, store, job, "changes", ["run", "accepted"]).where((F.col("run") == run) & F.col("accepted"))

    merged = store.read("loans_merged")
    if merged is None or not changes.isEmpty():
        if merged is None:
            merged = base.select(*LOAN_COLUMNS, F.lit(None).cast("bigint").alias("feed_seq"), F.lit(None).cast("string").alias("op"))
        rows = merged.unionByName(changes.select(*merged.columns))
        # A loan without any change has no feed_seq, which sorts first.
        newest = rows.groupBy("transaction_id").agg(F.max_by(F.struct(*rows.columns), F.struct("feed_seq")).alias("_row"))
        store.commit(job, {"loans_merged": store.stage("loans_merged", newest.select("_row.*"))}, {"run": run})
        merged = store.read("loans_merged")
    return merged.where(~F.col("op").eqNullSafe(DELETE)).select(*LOAN_COLUMNS)


def run_late_feed_report(feed_stream: DataFrame, store: TableStore) -> DataFrame:
    """Per library, valid I/U changes reported more than 30 days after the loan day
    (UTC ingestion date minus loan date), redeliveries counted."""
    checked = validated_changes(feed_stream).where(F.col("reject_reason").isNull() & F.col("op").isin("I", "U"))
    delay = F.datediff(utc_date("ingested_at"), F.col("transaction_date"))
    late = checked.select("library_id", delay.alias("delay_days")).where(F.col("delay_days") > 30)
    totals = late.groupBy("library_id").agg(
        F.count(F.lit(1)).alias("late_changes"), F.max("delay_days").cast("int").alias("max_delay_days")
    )
    return update_totals(totals, ["library_id"], store, "stream_late_feed_report")


# -- queries over an extract folder ------------------------------------------------------


def _session_store(spark: SparkSession, job: str) -> TableStore:
    configure_state_store(spark)
    return TableStore(spark, scratch_dir(spark, job))


def _transactions_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_stream(spark, source_dir, model.TRANSACTIONS, "transactions.parquet")


def _feed_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_stream(spark, source_dir, model.LOAN_FEED, "loan_feed.parquet")


def stream_loans_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _session_store(spark, "stream_loans_dedup")
    return run_loans_dedup(_transactions_stream(spark, source_dir), store)


def stream_daily_library_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _session_store(spark, "stream_daily_library_counts")
    return run_daily_library_counts(_transactions_stream(spark, source_dir), store)


def stream_weekly_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _session_store(spark, "stream_weekly_costs")
    return run_weekly_costs(_transactions_stream(spark, source_dir), store)


def stream_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _session_store(spark, "stream_fact_append")
    src = read_lending_sources(spark, source_dir)
    return run_fact_append(src, _transactions_stream(spark, source_dir), store)


def stream_feed_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _session_store(spark, "stream_feed_upsert")
    base = read_table(spark, extract_path(source_dir, "transactions"), model.TRANSACTIONS)
    return run_feed_upsert(base, _feed_stream(spark, source_dir), store)


def stream_late_feed_report(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _session_store(spark, "stream_late_feed_report")
    return run_late_feed_report(_feed_stream(spark, source_dir), store)


# Reference SQL: the final state of each stream equals a batch query.
STREAM_LOANS_DEDUP_SQL = "SELECT DISTINCT * FROM transactions"
STREAM_DAILY_LIBRARY_COUNTS_SQL = """
SELECT transaction_date, library_id, count(*) AS loans, CAST(sum(costs) AS DECIMAL(28,2)) AS total_costs
FROM (SELECT DISTINCT * FROM transactions) GROUP BY transaction_date, library_id"""
STREAM_WEEKLY_COSTS_SQL = """
SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS week_start, library_id, count(*) AS loans,
       CAST(sum(costs) AS DECIMAL(28,2)) AS total_costs
FROM (SELECT DISTINCT * FROM transactions) GROUP BY 1, 2"""
STREAM_LATE_FEED_REPORT_SQL = VALID_CHANGES_SQL + """
SELECT library_id, count(*) AS late_changes, CAST(max(d) AS INTEGER) AS max_delay_days
FROM (SELECT library_id, CAST(timezone('UTC', ingested_at) AS DATE) - transaction_date AS d
      FROM valid WHERE op IN ('I', 'U'))
WHERE d > 30 GROUP BY library_id"""
