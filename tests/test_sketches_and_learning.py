"""Approximate answers stay within their bounds; learned models beat baselines."""

from __future__ import annotations

import math

from starloom.plans import matching, sketches
from tests.support import data_dir, duck_for


def test_sketch_bounds(spark):
    folder = data_dir("sf0.01")
    con = duck_for(folder)
    est = {(r[0], r[1], r[2]): r[3] for r in sketches.approx_distinct_patrons_by_library_month(spark, folder).collect()}
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in con.sql(
            "SELECT library_id, year(transaction_date), month(transaction_date), count(DISTINCT patron_id) "
            "FROM transactions WHERE patron_id IS NOT NULL GROUP BY ALL"
        ).fetchall()
    }
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    n_total = con.sql("SELECT count(*) FROM (SELECT DISTINCT * FROM transactions) WHERE book_id IS NOT NULL").fetchall()[0][0]
    counts = dict(con.sql("SELECT book_id, count(*) FROM (SELECT DISTINCT * FROM transactions) WHERE book_id IS NOT NULL GROUP BY 1").fetchall())
    top = {r.book_id: r.approx_loans for r in sketches.approx_top_books(spark, folder).collect()}
    assert {b for b, c in counts.items() if c >= 0.01 * n_total} <= set(top)
    assert all(counts[b] >= 0.005 * n_total and abs(top[b] - counts[b]) <= 0.001 * n_total for b in top)
    sample = dict(sketches.sample_loans_by_library(spark, folder).groupBy("library_id").count().collect())
    per_lib = dict(con.sql("SELECT library_id, count(*) FROM (SELECT DISTINCT * FROM transactions) GROUP BY 1").fetchall())
    assert all(abs(sample.get(k, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1 for k, n in per_lib.items())
    again = dict(sketches.sample_loans_by_library(spark, folder).groupBy("library_id").count().collect())
    assert again == sample


def test_clusters_and_duplicates_are_consistent(spark):
    folder = data_dir("sf0.01")
    clusters = matching.patron_duplicate_clusters(spark, folder)
    assert clusters.where("cluster_id > patron_id").count() == 0
    dups = matching.location_duplicates(spark, folder)
    assert dups.where("canonical_id > location_id").count() == 0


def test_duration_quantiles_within_rank_bounds(spark):
    folder = data_dir("sf0.01")
    con = duck_for(folder)
    values = {}
    for lib, d in con.sql(
        "SELECT library_id, duration FROM (SELECT DISTINCT * FROM transactions) WHERE duration IS NOT NULL ORDER BY 1, 2"
    ).fetchall():
        values.setdefault(lib, []).append(d)
    rows = sketches.approx_duration_quantiles(spark, folder).collect()
    assert {r.library_id for r in rows} == set(values)
    for r in rows:
        ordered = values[r.library_id]
        n = len(ordered)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions), (r.library_id, q, got)
