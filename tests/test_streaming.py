"""Streams survive restarts: rows arriving over several runs are neither lost nor
repeated, late repeats count once, and the final state equals the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starloom.plans import dimensional, feed, model
from starloom.plans.star import read_lending_sources
from starloom.sources.store import TableStore
from starloom.streaming import loans as streams
from tests.support import data_dir, normalise


def _deliveries(spark, tmp_path, spec, parts, runs):
    """A table of the small extracts as a stream that grows between runs: its rows come
    in ``parts`` files, the last with early rows again; yields the stream of each run."""
    table = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{spec.name}.parquet"))
    ordered = table.withColumn("_i", F.monotonically_increasing_id())
    step = ordered.count() // parts + 1
    for p in range(parts):
        chunk = ordered.where((F.col("_i") >= p * step) & (F.col("_i") < (p + 1) * step)).drop("_i")
        if p == parts - 1:
            chunk = chunk.unionByName(table.limit(50))
        chunk.coalesce(1).write.parquet(str(tmp_path / f"incoming-{spec.name}" / f"batch-{p:03d}"))
    live = tmp_path / f"live-{spec.name}"
    live.mkdir()
    for upto in runs:
        for p in range(len(os.listdir(live)), upto):
            os.symlink(tmp_path / f"incoming-{spec.name}" / f"batch-{p:03d}", live / f"batch-{p:03d}")
        yield spark.readStream.schema(spec.ddl).option("maxFilesPerTrigger", "1").parquet(f"{live}/*")


def _same(found, expected):
    assert normalise(found.collect()) == normalise(expected.collect())


def test_loans_and_totals_across_restarts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for stream in _deliveries(spark, tmp_path, model.TRANSACTIONS, 3, (1, 3)):
        loans = streams.run_loans_dedup(stream, store)
        days = streams.run_daily_library_counts(stream, store)
        weeks = streams.run_weekly_costs(stream, store)
    expected = spark.read.parquet(os.path.join(data_dir("sf0.001"), "transactions.parquet")).distinct()
    _same(loans, expected)
    totals = F.count(F.lit(1)), F.sum("costs").cast("decimal(28,2)")
    _same(days, expected.groupBy("transaction_date", "library_id").agg(*totals))
    _same(weeks, expected.groupBy(F.to_date(F.date_trunc("week", "transaction_date")), "library_id").agg(*totals))


def test_fact_append_across_restarts(spark, tmp_path):
    source = data_dir("sf0.001")
    store = TableStore(spark, str(tmp_path / "store"))
    src = read_lending_sources(spark, source)
    for stream in _deliveries(spark, tmp_path, model.TRANSACTIONS, 3, (1, 3)):
        fact = streams.run_fact_append(src, stream, store)
    _same(fact, dimensional.fact_lend(spark, source))
    assert len(store.commits("star_maps")) == 1
    aside = spark.read.parquet(f"{store.root}/stream_fact_append/fact_lend").where("not resolved")
    _same(aside.select("loan.transaction_id", "reason"), dimensional.unresolved_loans(spark, source).select("transaction_id", "reason"))


def test_feed_across_restarts(spark, tmp_path):
    source = data_dir("sf0.001")
    store = TableStore(spark, str(tmp_path / "store"))
    base = spark.read.parquet(os.path.join(source, "transactions.parquet"))
    for stream in _deliveries(spark, tmp_path, model.LOAN_FEED, 3, (1, 3, 3)):
        loans = streams.run_feed_upsert(base, stream, store)
    _same(loans, feed.transactions_upsert(spark, source))
    # The last run had nothing new to merge.
    assert [c["info"]["run"] for c in store.commits("stream_feed_upsert")] == [1, 2]


def test_an_older_change_in_a_later_run_does_not_win(spark, tmp_path):
    # Made-up changes of one loan: the deletion comes first, an older update after it.
    row = "cast({0} as bigint) feed_seq, timestamp '2026-01-0{0} 00:00:00' ingested_at, '{1}' op, 7L transaction_id, 1L patron_id, 'A' book_id, '2026-01-01' transaction_date, 1 transaction_type, '1.00' costs, 1L duration, 1L library_id"
    base = spark.createDataFrame([], model.TRANSACTIONS.ddl)
    store = TableStore(spark, str(tmp_path / "store"))
    for seq, op, left in ((3, "D", 0), (2, "U", 0), (4, "I", 1)):
        spark.sql("select " + row.format(seq, op)).write.mode("append").parquet(str(tmp_path / "feed"))
        stream = streams.read_stream(spark, str(tmp_path / "feed"), model.LOAN_FEED)
        assert streams.run_feed_upsert(base, stream, store).count() == left


def test_late_feed_report_across_restarts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for stream in _deliveries(spark, tmp_path, model.LOAN_FEED, 2, (1, 2)):
        report = streams.run_late_feed_report(stream, store)
    delivered = spark.read.parquet(str(tmp_path / "incoming-loan_feed" / "*"))
    late = feed.valid_changes(delivered).where("op <> 'D'").withColumn("late", F.datediff(F.to_date("ingested_at"), "transaction_date"))
    _same(report, late.where("late > 30").groupBy("library_id").agg(F.count("*"), F.max("late")))
