"""Clustering whole-number vectors around centroids, on dictionaries of their parts.

Each task cuts its vectors into blocks of dimensions and replaces every block by its
place in a dictionary of the distinct parts that occur there. Nothing is lost by this.
A round then measures the exact distance of each distinct part to every centroid once
and adds up, per vector, the distances that its codes name. The sums behind the new
centroids are taken from the dictionaries too: each part times how often a cluster
has it.

Blocks are as wide as they pay: a block with few distinct parts, as where many vectors
are copies, stays whole, and others are halved. The coded vectors are checkpointed,
so the rounds don't read the table again. What a round brings to the driver is one row
per cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_root

# Vectors that share dictionaries; codes of two bytes can tell as many parts apart.
CHUNK_ROWS = 16_384
# A block stays whole if it has at most this share of distinct parts.
_PAYS = 0.25
_CODED = "ids array<bigint>, firsts array<int>, widths array<int>, parts array<binary>, codes array<binary>"


def encode_blocks(matrix: np.ndarray, first: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of dimensions as (first dimension, distinct parts, code of each row)."""
    width = matrix.shape[1]
    if width == 1:
        parts, codes = np.unique(matrix[:, 0], return_inverse=True)
        yield first, parts[:, None], codes.astype("<u2")
        return
    # Equal rows have equal bytes, which sort much faster than rows of numbers.
    rows = np.ascontiguousarray(matrix).view(f"V{8 * width}")[:, 0]
    _, where, codes = np.unique(rows, return_index=True, return_inverse=True)
    if len(where) <= _PAYS * len(matrix):
        yield first, matrix[where], codes.astype("<u2")
        return
    yield from encode_blocks(matrix[:, : width // 2], first)
    yield from encode_blocks(matrix[:, width // 2 :], first + width // 2)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK_ROWS):
            ids, vectors = batch.slice(at, CHUNK_ROWS).columns
            blocks = list(encode_blocks(vectors.flatten().to_numpy().reshape(len(ids), -1)))
            yield pa.RecordBatch.from_pylist(
                [{
                    "ids": ids.to_pylist(),
                    "firsts": [first for first, _, _ in blocks],
                    "widths": [parts.shape[1] for _, parts, _ in blocks],
                    "parts": [parts.tobytes() for _, parts, _ in blocks],
                    "codes": [codes.tobytes() for _, _, codes in blocks],
                }],
                pa.schema([("ids", pa.list_(pa.int64())), ("firsts", pa.list_(pa.int32())), ("widths", pa.list_(pa.int32())), ("parts", pa.list_(pa.binary())), ("codes", pa.list_(pa.binary()))]),
            )


def _assign(chunk: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """Nearest centroid and squared distance of each vector of a chunk, and its blocks."""
    blocks, distance = [], 0
    for first, width, parts, codes in zip(chunk["firsts"], chunk["widths"], chunk["parts"], chunk["codes"], strict=True):
        parts, codes = np.frombuffer(parts, np.int64).reshape(-1, width), np.frombuffer(codes, "<u2")
        apart = ((parts[:, None, :] - centroids[None, :, first : first + width]) ** 2).sum(axis=2)
        distance = distance + apart[codes]
        blocks.append((first, parts, codes))
    nearest = distance.argmin(axis=1)  # the first of equals
    return nearest, distance[np.arange(len(nearest)), nearest], blocks


def _totals(coded: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Per cluster that has vectors: their number, summed distance and componentwise sums."""
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                nearest, distance, blocks = _assign(chunk, centroids)
                sums, inertia = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
                np.add.at(inertia, nearest, distance)
                for first, parts, codes in blocks:
                    times = np.bincount(nearest * len(parts) + codes, minlength=k * len(parts)).reshape(k, -1)
                    sums[:, first : first + parts.shape[1]] = times @ parts
                yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(np.bincount(nearest, minlength=k)), pa.array(inertia), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "inertia", "sums"])

    partial = coded.mapInArrow(add_up, "cluster int, n bigint, inertia bigint, sums array<bigint>").where("n > 0")
    # Number and inertia go along as two more entries. Sums over all vectors may outgrow 64 bits.
    entries = partial.select("cluster", F.posexplode(F.concat(F.array("n", "inertia"), "sums")).alias("place", "x"))
    totals: dict[int, list[int]] = {}
    for number, _, x in sorted(entries.groupBy("cluster", "place").agg(F.sum(F.col("x").cast("decimal(38,0)"))).collect()):
        totals.setdefault(number, []).append(int(x))
    return {number: (n, inertia, sums) for number, (n, inertia, *sums) in totals.items()}


@dataclass
class Clusters:
    """``rows`` holds id, cluster and distance (squared) of every vector; ``centroids``
    has one row per cluster, and ``inertia`` the distances summed over each cluster."""

    rows: DataFrame
    centroids: np.ndarray
    inertia: list[int]


def cluster(vectors: DataFrame, start: Column, k: int, rounds: int = 10) -> Clusters:
    """Group vectors around ``k`` centroids, in exact whole numbers.

    ``vectors`` has id (long) and v, an array of longs without nulls; all are equally
    long, else ValueError. The first centroids are the vectors with the smallest values
    of ``start``, in that order, ties by id and components, null last. Each round assigns
    every vector to the nearest centroid (squared Euclidean distance, ties to the smaller
    number) and moves the centroids to the floored means of their vectors; one without
    vectors stays. Rounds that would change nothing are left out. Repeated rows and
    null ids count like others. With fewer than ``k`` vectors each starts a centroid;
    an empty table has no clusters. Components below 2**26 keep distances of up to
    1,000 dimensions exact.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    first = vectors.select("v").orderBy(start.asc_nulls_last(), F.col("id").asc_nulls_last(), "v").limit(k).collect()
    if not first:
        return Clusters(vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), np.zeros((0, 0), np.int64), [])
    size = len(first[0].v)
    if not vectors.where(F.size("v") != size).isEmpty():
        raise ValueError("the vectors differ in length")
    centroids = np.array([row.v for row in first], np.int64)
    coded = vectors.select("id", F.col("v").cast("array<bigint>")).mapInArrow(_encode, _CODED).checkpoint(eager=True)
    for _ in range(rounds):
        totals = _totals(coded, centroids)
        moved = centroids.copy()
        for number, (n, _, sums) in totals.items():
            moved[number] = [total // n for total in sums]
        if (moved == centroids).all():
            break
        centroids = moved
    totals = _totals(coded, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                nearest, distance, _ = _assign(chunk, centroids)
                yield pa.RecordBatch.from_arrays([pa.array(chunk["ids"], pa.int64()), pa.array(nearest, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    rows = coded.mapInArrow(assigned, "id bigint, cluster int, distance bigint")
    return Clusters(rows, centroids, [totals.get(i, (0, 0))[1] for i in range(len(centroids))])
