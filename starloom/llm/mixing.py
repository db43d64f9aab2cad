"""Mixing sources to target weights, in blocks that a splitting tree deals to shards.

Each source is cut into blocks of documents by a hash, in an order drawn at random. Its
target says how many blocks the mix takes: whole rounds through the source, then
blocks in their order, and of the first one that is too large the documents that still
fit. What is then left of the target goes on to the next blocks. A tree then
splits these quotas among the output shards: at each node, the blocks of one half of
the shards are a draw without replacement from the blocks of all (a multivariate
hypergeometric draw), so every shard gets the same number of blocks, at random from all
sources, and no block goes astray or twice. A shard's documents are shuffled within it.

Only the quotas, one number per source and shard, pass through Spark's driver; all that
touches documents or blocks is DataFrame work.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_DOCUMENTS = 500


def word_count(text: str | Column) -> Column:
    """Words of a whole text, parted by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add weight and target to one row per source (source, source_size).

    Sources in the order of their names, null last, take the weights in turn. They
    share ``share`` times the total size by weight; a target stops at ``most`` times its
    source's size and the rest of the sources share the excess, until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    # The sources that stop at their caps are those with the smallest caps for their
    # weights; the level is what one unit of weight gets among the others.
    rows = rows.withColumn("full_at", F.col("cap") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * float(share) - capped) / open_weight
    rows = rows.withColumn("level", level)
    shared = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everything)
    return rows.withColumn("target", F.least("cap", F.coalesce(shared * F.col("weight"), "cap"))).drop("cap", "full_at", "level")


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) that each shard (row) gets."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    half = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(half, left, random), split_quotas(quotas - half, shards - left, random)])


def _block_order(entries: DataFrame, seed: int) -> DataFrame:
    """One row per block: its place in the source's random order, and whether the last,
    incomplete round takes all of it ("whole"), some of it or, null, nothing."""
    sums = entries.groupBy("number", "rounds", "rest", "block").agg(F.sum("size").alias("size"))
    source = Window.partitionBy("number")
    order = source.orderBy(F.xxhash64(F.lit(seed), "number", "block"), "block")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.col("rest") - before
    part = F.when(left <= 0, None).when(left >= F.col("size"), "whole").otherwise("some")
    return sums.select(
        "number", "rounds", "block", left.alias("left"), part.alias("part"), (F.row_number().over(order) - 1).alias("place"), F.count(F.lit(1)).over(source).alias("blocks")
    )


def _fitting(entries: DataFrame) -> DataFrame:
    """(number, block, place, cut, left, taken): the draws taken of each block and what
    they leave of ``left``.

    A block's documents follow in random order, each taken if it still fits.
    """
    inside = entries.groupBy("number", "block", "place", "cut", "left").agg(F.array_sort(F.collect_list(F.struct("draw", "size"))).alias("rows"))

    def take(so_far: Column, row: Column) -> Column:
        more = F.struct((so_far["left"] - row["size"]).alias("left"), F.concat(so_far["taken"], F.array(row["draw"])).alias("taken"))
        return F.when(row["size"] <= so_far["left"], more).otherwise(so_far)

    start = F.struct("left", F.array().cast("array<bigint>").alias("taken"))
    return inside.withColumn("end", F.aggregate("rows", start, take)).select("number", "block", "place", "cut", "end.left", "end.taken")


def _fill(entries: DataFrame, blocks: DataFrame) -> DataFrame:
    """(number, block, taken): the draws taken of each block that is taken in part.

    What a source's cut block leaves of the target is offered to the later blocks, of
    which only documents that fit into it count: again whole blocks in their order and
    then one that is cut, until the target is met or no document fits. Each turn leaves
    less, mostly far less, so there are few.
    """
    places = blocks.select("number", "block", "place")
    turn = blocks.where("part = 'some'").select("number", "block", "place", F.lit(True).alias("cut"), "left")
    found = _fitting(entries.join(F.broadcast(turn), ["number", "block"])).checkpoint(eager=True)
    taken = found.select("number", "block", "taken")
    while not (unmet := found.where("cut and left >= 1")).isEmpty():
        # At most one row per source.
        unmet = F.broadcast(unmet.select("number", F.col("place").alias("after"), F.col("left").alias("room")))
        later = entries.join(unmet, "number").where("size > 0 and size <= room").join(places, ["number", "block"]).where("place > after").drop("after")
        sums = later.groupBy("number", "block", "room").agg(F.sum("size").alias("sum"), F.first("place").alias("place"))
        before = Window.partitionBy("number").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.withColumn("left", F.col("room") - F.coalesce(F.sum("sum").over(before), F.lit(0))).where("left > 0")
        turn = sums.select("number", "block", (F.col("sum") > F.col("left")).alias("cut"), "left")
        found = _fitting(later.join(turn, ["number", "block"])).checkpoint(eager=True)
        taken = taken.unionByName(found.select("number", "block", "taken"))
    return taken


def _taken_first(blocks: DataFrame, taken: DataFrame) -> DataFrame:
    """Number the blocks anew, those that the last round takes something of first."""
    blocks = blocks.join(taken.select("number", "block", F.lit("some").alias("_more")), ["number", "block"], "left")
    blocks = blocks.withColumn("part", F.coalesce("part", "_more")).drop("_more")
    return blocks.withColumn("place", F.row_number().over(Window.partitionBy("number").orderBy(F.col("part").isNull(), "place")) - 1)


def _deal(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """(number, ends): for each source, how many of its blocks go to the first shard, to
    the first two, and so on."""
    quotas = blocks.groupBy("number").agg((F.max(F.col("rounds") * F.col("blocks")) + F.count("part")).alias("quota"))
    rows = quotas.orderBy("number").collect()
    dealt = split_quotas(np.array([r.quota for r in rows], np.int64), shards, np.random.default_rng(seed))
    ends = [{"number": r.number, "ends": column} for r, column in zip(rows, dealt.cumsum(axis=0).T.tolist(), strict=True)]
    table = F.from_json(F.lit(json.dumps(ends)), "array<struct<number: int, ends: array<bigint>>>")
    return blocks.sparkSession.range(1).select(F.inline(table))


def _columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def mix(
    docs: DataFrame,
    key: str | Sequence[str],
    source: str,
    size: str,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    shards: int = 16,
    seed: int = 7,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``shards`` to every row.

    ``shards`` lists the output shards that take a copy of the row; it is empty for a row
    that the mix leaves out. What is taken of a source comes as near its target as its
    documents allow. ``key`` is one column or several; rows of one source that are equal
    in all of them, null too, are taken together.
    The same rows give the same mix in every run. Existing columns of these names are
    replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("source_size", "target", "shards")
    draw = F.xxhash64(F.lit(seed), *_columns(key))
    light = docs.select(F.col(source).alias("source"), draw.alias("draw"), F.col(size).cast("bigint").alias("size"))
    light = light.groupBy("source", "draw").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("documents")).checkpoint(eager=True)

    # One row per source; small, and sent to all executors as such.
    sources = light.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum("documents").alias("documents"))
    rounds = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = source_targets(sources, weights, share, most).select(
        "source",
        "source_size",
        "target",
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("number"),
        F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("cuts"),
        rounds.alias("rounds"),
        (F.col("target") - rounds * F.col("source_size")).alias("rest"),
    )
    sources = sources.select(F.struct("*").alias("_mix")).checkpoint(eager=True)

    def placed(rows: DataFrame, source: str, draw: Column) -> DataFrame:
        rows = rows.join(F.broadcast(sources), F.col(source).eqNullSafe(F.col("_mix.source")))
        return rows.withColumn("_draw", draw).withColumn("_block", F.pmod("_draw", "_mix.cuts"))

    entries = placed(light, "source", F.col("draw")).select("_mix.number", "_mix.rounds", "_mix.rest", F.col("_block").alias("block"), "draw", "size")
    blocks = _block_order(entries, seed).checkpoint(eager=True)
    taken = _fill(entries.select("number", "block", "draw", "size"), blocks)
    blocks = _taken_first(blocks, taken).checkpoint(eager=True)

    # A source's blocks are numbered through its rounds; each goes to the first shard
    # whose share ends beyond its number.
    last = F.when(F.col("part").isNull(), F.col("rounds") - 1).otherwise(F.col("rounds"))
    numbers = F.when(last >= 0, F.transform(F.sequence(F.lit(0).cast("bigint"), last), lambda i: i * F.col("blocks") + F.col("place")))
    to = F.transform(F.coalesce(numbers, F.array().cast("array<bigint>")), lambda n: F.size(F.filter("ends", lambda end: end <= n)))
    units = blocks.join(F.broadcast(_deal(blocks, shards, seed)), "number").join(taken, ["number", "block"], "left")
    units = units.select(F.struct("number", "block", "rounds", "taken", to.alias("shards")).alias("_unit"))

    rows = placed(docs, source, draw).join(units, (F.col("_mix.number") == F.col("_unit.number")) & (F.col("_block") == F.col("_unit.block")))
    passed_over = ~F.array_contains("_unit.taken", F.col("_draw"))
    own = F.when(passed_over, F.slice("_unit.shards", F.lit(1), F.col("_unit.rounds").cast("int"))).otherwise(F.col("_unit.shards"))
    return rows.withColumns({"source_size": F.col("_mix.source_size"), "target": F.col("_mix.target"), "shards": own}).drop("_mix", "_draw", "_block", "_unit")


def draw_shards(mixed: DataFrame, key: str | Sequence[str], seed: int = 7) -> DataFrame:
    """The rows of the mix, one per copy, shard by shard and in random order within each.

    ``shards`` gives way to ``shard``. A large shard is written by several tasks.
    """
    copies = mixed.select("*", F.posexplode("shards").alias("_copy", "shard")).drop("shards")
    turn = F.xxhash64(F.lit(seed), F.lit("turn"), *_columns(key), "_copy")
    return copies.withColumn("_turn", turn).repartitionByRange("shard", "_turn").sortWithinPartitions("shard", "_turn").drop("_copy", "_turn")
