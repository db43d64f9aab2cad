"""Change feed: strict parsing, validation and the merge laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from starloom.functions.dates import parse_date_text, week_start
from starloom.functions.numbers import parse_decimal_text
from starloom.operators.merge import apply_changes
from starloom.plans import model
from starloom.plans.feed import LOAN_COLUMNS, validated_changes


def test_date_text(spark):
    texts = ["2026-01-31", "2026/01/31", "2026-13-41", "31.12.2026", "", "n/a", "2026/02/30", " 2026-01-31", "2026-01/31", None, "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date_text("t").alias("d")).collect()]
    assert got == [dt.date(2026, 1, 31), dt.date(2026, 1, 31), None, None, None, None, None, None, None, None, dt.date(2024, 2, 29)]


def test_decimal_text(spark):
    texts = ["12.50", " 3 ", "-0.5", "+7", "12,50", "EUR 2.00", "free", "", "1.234", "12.", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_decimal_text("t").alias("d")).collect()]
    assert got == [Decimal("12.50"), Decimal("3.00"), Decimal("-0.50"), Decimal("7.00"), None, None, None, None, None, None, None]


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 4),), (dt.date(2026, 1, 5),)], "d date")
    assert [r.w for r in df.select(week_start("d").alias("w")).collect()] == [dt.date(2025, 12, 29), dt.date(2026, 1, 5)]


def _feed(spark, rows):
    # Made-up feed rows for the test.
    return spark.createDataFrame(rows, model.LOAN_FEED.ddl)


def test_validation_reasons(spark):
    ts = dt.datetime(2026, 1, 1)
    feed = _feed(
        spark,
        [
            (1, ts, " u ", 5, 1, "A1", "2026-01-02", 1, "1.50", None, 3),
            (2, ts, "X", 5, 1, "A1", "2026-01-02", 1, "1.50", None, 3),
            (3, ts, "I", 6, 1, "A1", "2026/02/30", 1, "1.50", None, 3),
            (4, ts, "I", 6, 1, "A1", "2026-02-03", 1, "1,50", None, 3),
            (5, ts, "d", 7, 9, "A9", "junk", None, "junk", 4, None),
            (6, ts, "I", 6, 1, "A1", "2026-02-03", 1, "2", None, None),
        ],
    )
    got = {r.feed_seq: (r.op, r.reject_reason) for r in validated_changes(feed).collect()}
    assert got == {1: ("U", None), 2: ("X", "op"), 3: ("I", "transaction_date"), 4: ("I", "costs"), 5: ("D", None), 6: ("I", "library_id")}
    deleted = [r for r in validated_changes(feed).collect() if r.feed_seq == 5][0]
    assert deleted.patron_id is None and deleted.library_id is None and deleted.transaction_id == 7


def test_merge_laws(spark):
    base = spark.createDataFrame(
        [(1, 1, "A", dt.date(2020, 1, 1), 1, Decimal(1), 5, 1), (2, 2, "B", dt.date(2020, 1, 2), 1, Decimal(2), None, 1)],
        model.TRANSACTIONS.ddl,
    )
    changes = spark.createDataFrame(
        [
            (10, "U", 1, 1, "A", dt.date(2020, 1, 1), 1, Decimal(9), 6, 1),
            (11, "D", 2, None, None, None, None, None, None, None),
            (12, "I", 3, 3, "C", dt.date(2021, 1, 1), 2, Decimal(3), None, 2),
            (13, "U", 1, 1, "A", dt.date(2020, 1, 1), 1, Decimal(8), 7, 1),
        ],
        "feed_seq long, op string, " + model.TRANSACTIONS.ddl,
    )
    once = sorted(tuple(r) for r in apply_changes(base, changes, "transaction_id", LOAN_COLUMNS).collect())
    assert [r[0] for r in once] == [1, 3] and once[0][5] == Decimal(8)
    twice = apply_changes(base, changes.unionByName(changes), "transaction_id", LOAN_COLUMNS)
    assert sorted(tuple(r) for r in twice.collect()) == once
    first = apply_changes(base, changes.where("feed_seq <= 11"), "transaction_id", LOAN_COLUMNS)
    then = apply_changes(first, changes.where("feed_seq > 11"), "transaction_id", LOAN_COLUMNS)
    assert sorted(tuple(r) for r in then.collect()) == once


def test_utc_date_ignores_session_zone(spark):
    from starloom.plans.feed import utc_date

    instant = dt.datetime(2026, 3, 1, 2, 30, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(instant,)], "ts timestamp")
            assert df.select(utc_date("ts").alias("d")).first().d == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_upsert_job_resumes_and_is_idempotent(spark, tmp_path):
    from starloom.plans.feed import upsert_loans
    from starloom.sources.store import TableStore

    store = TableStore(spark, str(tmp_path / "store"))
    base = spark.createDataFrame(
        [(1, 1, "A", dt.date(2020, 1, 1), 1, Decimal(1), 5, 1), (1, 1, "A", dt.date(2020, 1, 1), 1, Decimal(1), 5, 1)],
        model.TRANSACTIONS.ddl,
    )
    changes = spark.createDataFrame(
        [
            (dt.datetime(2026, 1, 1), 10, "U", 1, 1, "A", dt.date(2020, 1, 1), 1, Decimal(9), 6, 1),
            (dt.datetime(2026, 1, 2), 11, "I", 2, 2, "B", dt.date(2021, 1, 1), 2, Decimal(3), None, 2),
            (dt.datetime(2026, 1, 3), 12, "D", 1, None, None, None, None, None, None, None),
        ],
        "ingested_at timestamp, feed_seq long, op string, " + model.TRANSACTIONS.ddl,
    )
    assert upsert_loans(spark, base, changes.where("feed_seq <= 10"), store) == {"last_seq": 10}
    assert [r.costs for r in store.read("loans").collect()] == [Decimal("9.00")]
    assert upsert_loans(spark, base, changes, store) == {"last_seq": 12}
    final = sorted(tuple(r) for r in store.read("loans").collect())
    assert [r[0] for r in final] == [2]
    assert upsert_loans(spark, base, changes, store) == {"last_seq": 12}
    assert sorted(tuple(r) for r in store.read("loans").collect()) == final
