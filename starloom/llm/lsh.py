"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash projects a vector on a random normal direction and cuts the line into steps of
equal width; close vectors mostly fall into the same step. A table's key joins several
hashes. A near vector that misses the query's own bucket is most likely just across
the nearest step edges, so a search also visits buckets with some steps moved by one,
those first that cross the nearest edges. Which of a query's edges to cross, counted
from the nearest, is worked out once for all queries from the distances to expect. The
candidates of all tables are merged, and each is compared once, by its exact Euclidean
distance. A query that meets few rows, as one far from the rest does, is compared with
all of them instead.

Each shard is indexed whole. Equal vectors are one entry of the index that names the
smallest of their ids, all that can be among the nearest.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.nearest import SHARD_ROWS, Best, in_shards, ranked, search_shards
from starloom.session import checkpoint_root


def probe_order(hashes: int, probes: int) -> list[tuple[int, ...]]:
    """The sets of edges to cross, likeliest first; edge 0 is a query's nearest one.

    Each hash has an edge on either side, so edges i and 2 * hashes - 1 - i belong to one
    hash when they are ordered by distance, and only one of them can be crossed. A set
    costs the sum of the squared distances to its edges, as expected of uniform places.
    """
    near = [(j + 1) * (j + 2) / (4 * (hashes + 1) * (hashes + 2)) for j in range(hashes)]
    cost = near + [1 - (j + 1) / (hashes + 1) + near[j] for j in reversed(range(hashes))]
    sets, waiting = [()], [(cost[0], (0,))]
    while waiting and len(sets) < probes:
        total, edges = heapq.heappop(waiting)
        last = edges[-1]
        if not any(2 * hashes - 1 - edge in edges for edge in edges):
            sets.append(edges)
        if last + 1 < 2 * hashes:
            heapq.heappush(waiting, (total + cost[last + 1], (*edges, last + 1)))
            heapq.heappush(waiting, (total - cost[last] + cost[last + 1], (*edges[:-1], last + 1)))
    return sets[:probes]


class HashTables:
    """Hash tables over distinct vectors. ``width`` is that of a step as a share of their mean length."""

    def __init__(self, vectors: np.ndarray, tables: int, hashes: int, width: float, probes: int, seed: int):
        random = np.random.default_rng(seed)
        self.step = width * (float(np.sqrt((vectors**2).sum(axis=1)).mean()) or 1.0)
        self.tables, self.hashes = tables, hashes
        self.lines = random.normal(size=(vectors.shape[1], tables * hashes))
        self.offset = random.uniform(size=tables * hashes)
        self.mixed = random.integers(1, 1 << 62, hashes) | 1
        buckets = self._steps(np.floor(self._places(vectors))) @ self.mixed
        self.rows = np.argsort(buckets, axis=0, kind="stable")
        self.buckets = np.take_along_axis(buckets, self.rows, axis=0)
        sets = probe_order(hashes, probes)
        self.crossed = np.zeros((2 * hashes, len(sets)), np.int64)
        for i, edges in enumerate(sets):
            self.crossed[list(edges), i] = 1

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.lines / self.step + self.offset

    def _steps(self, places: np.ndarray) -> np.ndarray:
        return places.astype(np.int64).reshape(-1, self.tables, self.hashes)

    def candidates(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """The distinct rows in the buckets that a query visits, and how often it met one."""
        places = self._places(query[None])
        into = (places - np.floor(places)).reshape(self.tables, self.hashes)
        # What crossing an edge adds to the bucket, the nearest edge first.
        moves = np.r_[-self.mixed, self.mixed][np.argsort(np.c_[into, 1 - into], axis=1, kind="stable")]
        wanted = (self._steps(np.floor(places))[0] @ self.mixed)[:, None] + moves @ self.crossed
        seen, met = np.zeros(len(self.rows), bool), 0
        for table in range(self.tables):
            buckets, rows = self.buckets[:, table], self.rows[:, table]
            low, high = (np.searchsorted(buckets, wanted[table], side) for side in ("left", "right"))
            for first, last in zip(low[low < high].tolist(), high[low < high].tolist(), strict=True):
                seen[rows[first:last]] = True
                met += last - first
        return np.flatnonzero(seen), met


def _distinct(ids: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct vectors, in the order of the smallest id of each, and that of each row."""
    vectors, group = np.unique(matrix, axis=0, return_inverse=True)
    members = np.lexsort((ids, group.ravel()))
    order = np.argsort(ids[members[np.searchsorted(group.ravel()[members], np.arange(len(vectors)))]])
    return vectors[order], np.argsort(order)[group.ravel()]


def _search(k: int, tables: int, hashes: int, width: float, probes: int, seed: int):
    def search(ids, matrix, query_ids, queries, limits):
        vectors, group = _distinct(ids, matrix)
        asked, asker = np.unique(queries, axis=0, return_inverse=True)
        index = HashTables(vectors, tables, hashes, width, probes, seed)
        found = Best(len(asked), k + 1)
        for number, query in enumerate(asked):
            rows, met = index.candidates(query)
            if met < tables * (k + 1):
                # Fewer than k others and itself in a table, on average: too few to choose from.
                rows = np.arange(len(vectors))
            cost = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
            if len(rows) > k + 1:
                near = cost <= np.partition(cost, k)[k]
                rows, cost = rows[near], cost[near]
            found.offer(np.full(len(rows), number), rows, cost)
        # From distinct vectors back to the rows that hold them.
        members = np.lexsort((ids, group))
        starts = np.searchsorted(group[members], np.arange(len(vectors) + 1))
        best = Best(len(query_ids), k)
        for place in range(k + 1):
            entry, cost = found.ids[asker.ravel(), place], found.cost[asker.ravel(), place]
            there = np.flatnonzero(cost < np.inf)
            for nth in range(k + 1):
                there = there[starts[entry[there]] + nth < starts[entry[there] + 1]]
                vector = ids[members[starts[entry[there]] + nth]]
                other = vector != query_ids[there]
                best.offer(there[other], vector[other], cost[there][other])
        query, vector, cost = best.hits()
        return query_ids[query], vector, cost

    return search


def neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    tables: int = 28,
    hashes: int = 8,
    width: float = 2.0,
    probes: int = 26,
    seed: int = 7,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` nearest rows of each query.

    ``vectors`` holds id (long, null: no part) and v, an array of numbers; ``is_query``
    chooses the queries among its rows. The score is the exact Euclidean distance; ties
    go to the smaller id. More tables and probes find more of the true neighbours.
    ``width`` is the width of a step as a share of the vectors' mean length.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.where(F.col("id").isNotNull()).select("id", "v", is_query.alias("asks"))
    sharded, shards = in_shards(rows, shard_rows)
    sharded = sharded.checkpoint(eager=True)
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    queries = sharded.where("asks").select("id", "v", F.lit(float("inf")).alias("limit"), everywhere.alias("shard"))
    hits = search_shards(sharded.select("id", "v", "shard"), queries, _search(k, tables, hashes, width, probes, seed))
    return ranked(hits, k).select("query_id", "rank", "vec_id", F.col("cost").alias("score"))
