"""Exact top-k search by inner product, with a ball tree per shard.

A node of the tree is a ball around some of a shard's vectors. The inner product of a
query with any of them is at most that with the centre plus the query's length times
the radius. A search opens the nodes in the order of these bounds and passes over a
node whose bound is below the k-th score found so far. Each query first searches one
shard; its k-th score there is shared with all other shards, which so start with a
limit instead of from nothing.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.nearest import SHARD_ROWS, Best, in_shards, ranked, search_shards
from starloom.session import checkpoint_root

LEAF_ROWS = 512


class _Node:
    def __init__(self, matrix: np.ndarray, rows: np.ndarray):
        own = matrix[rows]
        self.rows, self.centre = rows, own.mean(axis=0)
        away = ((own - self.centre) ** 2).sum(axis=1)
        self.radius = float(np.sqrt(away.max()))
        self.parts: list[_Node] = []
        if len(rows) > LEAF_ROWS:
            # Halves along the line to the farthest vector: balanced even among equal ones.
            order = np.argsort(own @ (own[away.argmax()] - self.centre), kind="stable")
            middle = len(rows) // 2
            self.parts = [_Node(matrix, rows[order[:middle]]), _Node(matrix, rows[order[middle:]])]


def _search(k: int):
    def search(ids, matrix, query_ids, queries, limits):
        best = Best(len(queries), k, limits)
        lengths = np.sqrt((queries**2).sum(axis=1))

        def bound(node: _Node, some: np.ndarray) -> np.ndarray:
            high = queries[some] @ node.centre + lengths[some] * node.radius
            return high + 1e-9 * (1 + np.abs(high) + lengths[some] * node.radius)

        root, everyone = _Node(matrix, np.arange(len(ids))), np.arange(len(queries))
        # Highest bound first; the count keeps nodes of equal bounds from being compared.
        heap, count = [(0.0, 0, root, everyone, bound(root, everyone))], 1
        while heap:
            _, _, node, some, high = heapq.heappop(heap)
            open_to = -high <= best.limit()[some]
            some = some[open_to]
            if not len(some):
                continue
            for part in node.parts:
                high = bound(part, some)
                heapq.heappush(heap, (-high.max(), count, part, some, high))
                count += 1
            if not node.parts:
                cost = -(queries[some] @ matrix[node.rows].T)
                cost[query_ids[some][:, None] == ids[node.rows]] = np.inf
                query, row = best.near(some, cost)
                finite = cost[query, row] < np.inf
                query, row = query[finite], row[finite]
                best.offer(some[query], ids[node.rows][row], cost[query, row])
        query, found, cost = best.hits()
        return query_ids[query], found, cost

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query.

    ``vectors`` holds id (long, null: no part) and v, an array of whole numbers;
    ``is_query`` chooses the queries among its rows. All other rows are candidates; ties
    go to the smaller id. Sums are exact below 2**53.
    """
    checkpoint_root(vectors.sparkSession)
    sharded, shards = in_shards(vectors.where(F.col("id").isNotNull()).select("id", "v", is_query.alias("asks")), shard_rows)
    sharded = sharded.checkpoint(eager=True)
    queries = sharded.where("asks").select("id", "v", "shard")
    search = _search(k)
    held = sharded.select("id", "v", "shard")
    home = search_shards(held, queries.withColumn("limit", F.lit(float("inf"))), search).checkpoint(eager=True)
    kth = ranked(home, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("cost").alias("limit"))
    others = F.explode(F.sequence(F.lit(1), F.lit(shards - 1))) if shards > 1 else None
    if others is not None:
        away = queries.join(kth, "id", "left").select("id", "v", F.coalesce("limit", F.lit(float("inf"))).alias("limit"), "shard", others.alias("step"))
        away = away.withColumn("shard", ((F.col("shard") + F.col("step")) % shards).cast("int")).drop("step")
        home = home.unionByName(search_shards(held, away, search))
    return ranked(home, k).select("query_id", "rank", "vec_id", (-F.col("cost")).cast("bigint").alias("score"))
