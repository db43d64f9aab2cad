"""Clustering on dictionaries of parts against plain arithmetic."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import centroids, jobs
from tests.support import data_dir


def _plain(ids, rows, k, rounds):
    """Every distance to every centroid, in every round."""
    start = sorted(range(len(rows)), key=lambda i: (ids[i] is None, ids[i] or 0, rows[i].tolist()))[:k]
    middle = rows[start].copy()

    def assign():
        apart = ((rows[:, None] - middle[None]) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds):
        nearest, _ = assign()
        for c in set(nearest.tolist()):
            members = rows[nearest == c]
            middle[c] = [int(total) // len(members) for total in members.sum(axis=0)]
    return middle, *assign()


def test_blocks_lose_nothing_and_keep_copies_whole():
    random = np.random.default_rng(5)
    rows = random.integers(-500, 500, (400, 7))
    for matrix in (rows, np.repeat(rows[:10], 40, axis=0)):
        back = np.empty_like(matrix)
        blocks = list(centroids.encode_blocks(matrix))
        for first, parts, codes in blocks:
            back[:, first : first + parts.shape[1]] = parts[codes]
        assert (back == matrix).all()
    assert len(blocks) == 1


@pytest.mark.parametrize("k", [1, 5])
def test_clusters_equal_a_plain_version(spark, k):
    random = np.random.default_rng(6)
    rows = random.integers(-300, 300, (700, 6))
    rows[200:450] = rows[0]  # a third of the vectors are copies
    rows[450:460] = -rows[:10]
    ids = [None if i % 97 == 0 else i % 600 for i in range(700)]
    frame = spark.createDataFrame(list(zip(ids, rows.tolist(), strict=True)), "id long, v array<long>").repartition(3)
    found = centroids.cluster(frame, F.col("id"), k, rounds=4)
    middle, nearest, distance = _plain(ids, rows, k, 4)
    assert (found.centroids == middle).all()
    want = sorted((str(i), int(c), int(d)) for i, c, d in zip(ids, nearest, distance, strict=True))
    assert sorted((str(r.id), r.cluster, r.distance) for r in found.rows.collect()) == want
    assert found.inertia == [int(distance[nearest == c].sum()) for c in range(k)]


def test_few_no_and_unequal_vectors(spark):
    frame = spark.createDataFrame([(3, [1, 1]), (1, [5, 5]), (2, [5, 5])], "id long, v array<long>")
    # Two equal first centroids: the later one stays empty and where it was.
    found = centroids.cluster(frame, F.col("id"), 8)
    assert sorted(map(tuple, found.rows.collect())) == [(1, 0, 0), (2, 0, 0), (3, 2, 0)] and found.centroids.tolist() == [[5, 5], [5, 5], [1, 1]]
    assert centroids.cluster(frame.limit(0), F.col("id"), 8).rows.count() == 0
    with pytest.raises(ValueError, match="length"):
        centroids.cluster(frame.unionByName(spark.createDataFrame([(4, [1])], frame.schema)), F.col("id"), 2)


def test_embeddings_without_64_finite_components_take_no_part(spark):
    folder = data_dir("odd")
    table = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).select("vec_id", "embedding").toPandas()
    table = table[[v is not None and len(v) == 64 and bool(np.isfinite(np.array(v, float)).all()) for v in table.embedding]]
    rows = np.floor(1024 * np.stack(table.embedding).astype(float)).astype(np.int64)
    order = [hashlib.sha256(f"3:{i}".encode()).hexdigest() for i in table.vec_id]
    middle, nearest, distance = _plain(order, rows, 8, 10)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle.tolist()]
    want = [(i, c, d, distance[nearest == c].sum(), distance.sum(), digests[c]) for i, c, d in zip(table.vec_id, nearest, distance, strict=True)]
    assert sorted(map(tuple, jobs.cluster_embeddings(spark, folder).collect())) == sorted(want)
