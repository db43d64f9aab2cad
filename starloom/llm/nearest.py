"""What the vector searches share: shards, blocks of queries, and the best hits so far.

The vectors are dealt to shards by their ids, the queries to blocks, and a task
searches one shard for one block. Both have a bounded size, so a task's memory has
one too, however many vectors or equal vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_ROWS = 16_384
_NO_ID = np.iinfo(np.int64).max


class Best:
    """The ``k`` candidates of lowest (cost, id) that each query has met so far."""

    def __init__(self, queries: int, k: int, limit: np.ndarray | float = np.inf):
        self.k = k
        self.cost = np.full((queries, k), np.inf)
        self.ids = np.full((queries, k), _NO_ID)
        #: Costs above which a query needs no candidate, known from elsewhere.
        self.known = np.broadcast_to(limit, (queries,))

    def limit(self) -> np.ndarray:
        return np.minimum(self.cost[:, -1], self.known)

    def offer(self, queries: np.ndarray, ids: np.ndarray, cost: np.ndarray) -> None:
        """Take in candidates, one per entry of the three arrays; repeats count once."""
        last = self.cost[queries, -1], self.ids[queries, -1]
        better = (cost < last[0]) | ((cost == last[0]) & (ids < last[1]))
        queries, ids, cost = queries[better], ids[better], cost[better]
        touched = np.unique(queries)
        queries = np.r_[queries, np.repeat(touched, self.k)]
        ids, cost = np.r_[ids, self.ids[touched].ravel()], np.r_[cost, self.cost[touched].ravel()]
        order = np.lexsort((ids, cost, queries))
        queries, ids, cost = queries[order], ids[order], cost[order]
        first = np.r_[True, (queries[1:] != queries[:-1]) | (ids[1:] != ids[:-1]) | (ids[1:] == _NO_ID)][: len(ids)]
        queries, ids, cost = queries[first], ids[first], cost[first]
        place = np.arange(len(queries)) - np.searchsorted(queries, queries)
        kept = place < self.k
        self.ids[queries[kept], place[kept]], self.cost[queries[kept], place[kept]] = ids[kept], cost[kept]

    def near(self, queries: np.ndarray, cost: np.ndarray, slack: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Places in a (query, candidate) matrix of costs that can still matter."""
        limit = self.limit()[queries]
        if cost.shape[1] > self.k:
            limit = np.minimum(limit, np.partition(cost, self.k - 1, axis=1)[:, self.k - 1])
        return np.nonzero(cost <= limit[:, None] + slack)

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and cost of all that was found."""
        query, place = np.nonzero(self.ids != _NO_ID)
        return query, self.ids[query, place], self.cost[query, place]


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def in_shards(vectors: DataFrame, rows: int = SHARD_ROWS) -> tuple[DataFrame, int]:
    """(id, v) rows with their shard, and the number of shards."""
    shards = max(1, -(-vectors.count() // rows))
    return vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")), shards


Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], Sequence[np.ndarray]]


def search_shards(sharded: DataFrame, queries: DataFrame, search: Search, rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, vec_id, cost) found by ``search`` in the shards that queries visit.

    ``sharded`` has id, v, shard; ``queries`` has id, v, shard and limit, one row per
    visit. ``search`` gets the ids and matrix of a shard, and the ids, matrix and limits
    of a block of queries, and returns arrays of query ids, vector ids and costs.
    Vectors of different lengths never meet. Of equally long vectors with one id the
    smallest counts, compared component by component.
    """
    blocks = max(1, -(-queries.groupBy("shard").count().agg(F.max("count")).first()[0] // rows)) if not queries.isEmpty() else 1
    # Named anew, as both sides may come from one DataFrame.
    left = sharded.select(*[F.col(c).alias(c) for c in sharded.columns]).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = queries.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "id"), F.lit(blocks)).cast("int"))
    out = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("cost", pa.float64())])

    def rows_of(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        ids = table["id"].to_numpy()
        matrix = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        order = np.lexsort((*matrix.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
        first = order[np.r_[True, np.diff(ids[order]) != 0]]
        return table.take(first), ids[first], matrix[first]

    def visit(vectors: pa.Table, block: pa.Table) -> pa.Table:
        if not vectors.num_rows or not block.num_rows:
            return out.empty_table()
        _, ids, matrix = rows_of(vectors)
        block, query_ids, query_matrix = rows_of(block)
        return pa.table(list(search(ids, matrix, query_ids, query_matrix, block["limit"].to_numpy())), out)

    keys = [F.size("v"), "shard", "block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(visit, "query_id bigint, vec_id bigint, cost double")


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` hits of lowest cost of each query, ranked from 1, ties by vec_id."""
    order = Window.partitionBy("query_id").orderBy("cost", "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
