"""Vector searches, sharding, mixing and the pipeline against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import balltree, lsh, mixing, sharding
from tests.support import data_dir


def _vectors(count=900, width=8, seed=2):
    random = np.random.default_rng(seed)
    rows = random.integers(-9, 10, (count, width))
    rows[: count // 3] = rows[0]  # a third of all vectors are equal
    return rows


@pytest.mark.parametrize("shard_rows", [10_000, 150])
def test_top_k_equals_all_products(spark, shard_rows):
    rows = _vectors()
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id long, v array<long>")
    frame = frame.unionByName(frame.where("id < 50")).unionByName(spark.createDataFrame([(None, [1] * 8), (5000, [1, 2])], frame.schema))
    found = balltree.top_k(frame, F.col("id") % 20 == 0, k=7, shard_rows=shard_rows)
    want = []
    for query in range(0, len(rows), 20):
        scores = rows @ rows[query]
        best = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != query][:7]
        want += [(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == want
    assert balltree.top_k(frame.limit(0), F.col("id") % 20 == 0).count() == 0


def test_top_k_of_fewer_candidates(spark):
    frame = spark.createDataFrame([(0, [1, 1]), (1, [2, 2]), (2, [3, 3])], "id long, v array<long>")
    assert [tuple(r) for r in balltree.top_k(frame, F.col("id") == 0, k=20).orderBy("rank").collect()] == [(0, 1, 2, 6), (0, 2, 1, 4)]


@pytest.mark.parametrize("shard_rows", [10_000, 400])
def test_neighbours_are_mostly_the_true_ones(spark, shard_rows):
    random = np.random.default_rng(4)
    rows = random.normal(size=(1500, 16))
    rows[:300] = rows[0]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id long, v array<double>")
    found = lsh.neighbours(frame, F.col("id") % 100 == 0, k=10, shard_rows=shard_rows).collect()
    hit = 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((rows - rows[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r.score - distance[r.vec_id]) < 1e-12 for r in own)
        hit += len({r.vec_id for r in own} & set(best))
    assert hit >= 0.9 * 150
    assert lsh.neighbours(frame.limit(0), F.col("id") % 100 == 0).count() == 0


def test_probes_come_in_order_of_success():
    sets = lsh.probe_order(3, 27)
    assert sets[:3] == [(), (0,), (1,)] and len(sets) == len(set(sets)) == 27  # all moves of three steps
    assert not any(5 - edge in edges for edges in sets for edge in edges)
    random = np.random.default_rng(3)
    into = random.uniform(size=(20_000, 8))
    edges = np.sort(np.c_[into, 1 - into], axis=1) ** 2
    costs = [edges[:, list(chosen)].sum(axis=1).mean() for chosen in lsh.probe_order(8, 40)]
    assert all(a <= b + 0.01 for a, b in zip(costs, costs[1:], strict=False))


@pytest.mark.parametrize(("centres", "most"), [(None, 0.85), (40, 0.15)])
def test_queries_meet_fewer_rows_than_exist(centres, most):
    random = np.random.default_rng(8)
    rows = random.normal(size=(8000, 64))
    if centres:  # groups of vectors that are close to each other
        rows = random.normal(size=(centres, 64)).repeat(8000 // centres, axis=0) + 0.3 * rows
    index = lsh.HashTables(rows, tables=28, hashes=8, width=0.8 if centres else 2.0, probes=26, seed=7)
    met, hit = 0, 0
    for query in range(0, 8000, 400):
        candidates, _ = index.candidates(rows[query])
        met += len(candidates)
        hit += len(set(candidates.tolist()) & set(np.argsort(((rows - rows[query]) ** 2).sum(axis=1))[1:11].tolist()))
    assert met < most * 20 * 8000 and hit >= 0.9 * 200


def test_equal_distances_and_repeated_ids(spark):
    rows = [(0, [0.0, 0.0]), (5, [1.0, 0.0]), (3, [0.0, 1.0]), (9, [-1.0, 0.0]), (2, [0.0, -1.0]), (7, [3.0, 0.0]), (7, [2.0, 0.0])]
    for order in (rows, rows[::-1]):
        frame = spark.createDataFrame(order, "id long, v array<double>")
        found = lsh.neighbours(frame, F.col("id") == 0, k=5).orderBy("rank").collect()
        assert [(r.vec_id, r.score) for r in found] == [(2, 1), (3, 1), (5, 1), (9, 1), (7, 2)]


def test_neighbours_of_vectors_far_from_the_rest(spark):
    random = np.random.default_rng(6)
    rows = random.normal(size=(1200, 16))
    rows[::100] *= 12
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id long, v array<double>")
    found = {(r.query_id, r.vec_id) for r in lsh.neighbours(frame, F.col("id") % 100 == 0, k=10).collect()}
    want = set()
    for query in range(0, 1200, 100):
        distance = ((rows - rows[query]) ** 2).sum(axis=1)
        want |= {(query, int(i)) for i in np.argsort(distance) if i != query and i in np.argsort(distance)[:11]}
    assert len(found) == 120 and len(found & want) >= 0.9 * 120
    assert lsh.neighbours(frame.where("id < 8"), F.col("id") == 0, k=10).count() == 7


def test_a_new_shard_only_takes_rows_into_itself(spark):
    docs = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"), F.lit("x").alias("slot"))
    weights = [1.0, 2.0, 0.0, 1.0]
    held = docs.select("*", sharding.winner("key", weights).alias("held"))
    rows = held.select("*", "held.shard", sharding.grown("key", F.col("held"), 4).alias("grown"))
    again = docs.select("key", sharding.winner("key", [*weights, 1.0])["shard"].alias("again"))
    assert rows.join(again, "key").where("again <> grown or (grown <> shard and grown <> 4)").count() == 0
    shares = {r.shard: r["count"] / 20_000 for r in rows.groupBy("shard").count().collect()}
    assert shares.keys() == {0, 1, 3} and abs(shares[1] - 0.5) < 0.02
    slots = sharding.number_slots(rows, "shard", ["key"]).groupBy("shard").agg(F.min("slot"), F.max("slot"), F.countDistinct("slot"), F.count("*"))
    assert all(r[1] == 0 and r[2] + 1 == r[3] == r[4] for r in slots.collect())


def _plain_targets(sizes, weights, share=1.5, most=2.0):
    targets, names = {}, sorted(sizes, key=lambda n: (n is None, n))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    while True:
        free = [n for n in names if n not in targets]
        unit = (share * sum(sizes.values()) - sum(targets.values())) / max(1, sum(weight[n] for n in free))
        over = [n for n in free if unit * weight[n] > most * sizes[n]]
        if not over:
            return targets | {n: unit * weight[n] for n in free}
        targets |= {n: most * sizes[n] for n in over}


def test_a_mix_meets_its_targets(spark):
    random = np.random.default_rng(5)
    names = ["big"] * 3000 + ["b"] * 900 + ["c", "ä", None] * 300 + ["tiny"] * 2 + ["none"]
    rows = [(i, name, 0 if name == "none" else int(random.integers(1, 200)), "x") for i, name in enumerate(names)]
    docs = spark.createDataFrame(rows, "id long, source string, size long, target string")
    mixed = mixing.mix(docs, "id", "source", "size", shards=5).checkpoint()
    again = mixing.mix(docs.repartition(7), "id", "source", "size", shards=5)
    assert mixed.count() == len(rows) and mixed.exceptAll(again).count() == 0
    want = _plain_targets({n: sum(r[2] for r in rows if r[1] == n) for n in set(names)}, (3, 1, 2))
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.size("shards")).alias("taken")).collect():
        assert r.target == pytest.approx(want[r.source])
        assert r.source == "tiny" or abs(r.taken - r.target) <= 20
    assert mixed.where(F.size("shards") > 2).count() == 0
    drawn = mixing.draw_shards(mixed, "id")
    assert drawn.count() == mixed.agg(F.sum(F.size("shards"))).first()[0] and {r.shard for r in drawn.select("shard").distinct().collect()} == set(range(5))
    assert mixing.mix(docs.limit(0), "id", "source", "size").count() == 0


def test_what_a_cut_block_leaves_goes_on_to_the_next_blocks(spark):
    # One document is longer than the target; whichever block holds it, the others fill in.
    docs = spark.range(2000).select(F.lit(None).cast("long").alias("id"), F.col("id").alias("text"), F.lit("a").alias("source"), F.when(F.col("id") == 7, 500_000).otherwise(250).alias("size"))
    for seed in range(4):
        mixed = mixing.mix(docs, ["id", "text"], "source", "size", share=0.45, seed=seed)
        row = mixed.agg(F.first("target"), F.sum(F.col("size") * F.size("shards")), F.max(F.size("shards")), F.max(F.array_max("shards"))).first()
        assert 0 <= row[0] - row[1] < 250 and row[2] == 1 and row[3] < 16


def test_split_quotas_share_all_blocks_evenly():
    quotas = np.array([500, 0, 33, 7])
    dealt = mixing.split_quotas(quotas, 6, np.random.default_rng(1))
    assert (dealt.sum(axis=0) == quotas).all() and dealt.min() >= 0 and set(dealt.sum(axis=1)) == {90}


def test_one_of_each_group_stays_whatever_its_id(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(None, "no copy of this"), (3, long), (3, long), (None, long + " more"), (9, "nor of that one"), (9, "and another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[4], rows[5]], key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_the_pipeline_runs_through(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir(scale))
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
    assert result.where("ids is null").count() == 0


def test_mixed_documents_keep_columns_that_the_mix_uses_too(spark):
    rows = [(i, f"some words of text {i}", "en", f"s{i % 2}", 20, "mine", [i], "own") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, target string, shards array<long>, document string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert len(found) > 200 and {(r.doc_id, r.target, *r.shards, r.document) for r in found} <= {(i, "mine", i, "own") for i in range(200)}
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0
