"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority over the hashes of a text's shingles, so
similar texts differ in few bits. Fingerprints at most ``distance`` bits apart are
linked, and linked documents form one component.

Finding the links (the pigeonhole principle): cut the bits into more blocks than may
differ. Two close fingerprints then agree in some of the blocks, so joining on each
choice of blocks meets every close pair, and the Hamming distance decides. Equal
fingerprints are one entry throughout. Where many fingerprints share a choice of
blocks, as those of a large group of near copies do, they are dealt to a grid of
cells of bounded size, and each cell reports links that connect its clusters instead
of all its pairs; the components are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.graph import connected_components
from starloom.session import checkpoint_root

BITS = 64
_HASHES_AT_ONCE = 65_536
# Rows of one join key that are compared pair by pair; more are searched for clusters.
_SMALL_RUN = 32


def _fingerprint(text: str | None, words: int) -> int:
    # On UTF-8 bytes, lower() and split() know ASCII letters and white space only.
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words)), strict=False) if len(found) > words else [found]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, shingles)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), _HASHES_AT_ONCE):
        some = hashes[first : first + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column, words: int = 4) -> Column:
    """SimHash of a whole text as a long.

    The text is lower-cased in A-Z and split at ASCII white space; every run of
    ``words`` words is a shingle, repeats included, and a shorter text is one shingle.
    Shingles are hashed with XXH64, seed 42. A text without words, or null, has 0.
    """

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_fingerprint(x.as_py(), words) for x in texts], pa.int64())

    return simhash(F.col(text) if isinstance(text, str) else text)


def block_masks(distance: int, blocks: int) -> list[int]:
    """Masks of the choices of blocks of which close fingerprints share at least one."""
    if not 0 <= distance < blocks <= BITS:
        raise ValueError("there must be more blocks than bits that may differ")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    chosen = [sum(some) for some in combinations(masks, blocks - distance)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in chosen]


def _cluster_links(prints: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Links that connect what is close, found by search: at most one per fingerprint."""
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= distance
            found, left = left[near], left[~near]
            reached.extend(found)
            yield np.stack([np.full_like(found, one), found])


def _links(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links among rows (key columns, then the fingerprint) sorted by key."""
    prints = rows[-1].view(np.uint64)  # of a negative number, bitwise_count() counts other bits
    starts = np.flatnonzero(np.r_[True, (rows[:-1, 1:] != rows[:-1, :-1]).any(axis=0)])
    lengths = np.diff(np.r_[starts, len(prints)])
    run = np.repeat(np.arange(len(starts)), lengths)
    found = [part for i in np.flatnonzero(lengths > _SMALL_RUN) for part in _cluster_links(prints[starts[i] : starts[i] + lengths[i]], distance)]
    small = lengths[run] <= _SMALL_RUN
    prints, run = prints[small], run[small]
    for step in range(1, min(_SMALL_RUN, len(prints))):
        near = (run[step:] == run[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= distance)
        found.append(np.stack([prints[step:][near], prints[:-step][near]]))
    a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.uint64)
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def close_pairs(prints: DataFrame, column: str, distance: int = 4, blocks: int = 6, cell: int = 16_384) -> DataFrame:
    """(a, b) links between fingerprints at most ``distance`` bits apart.

    The links connect exactly what all such pairs connect. ``prints`` must hold each
    fingerprint once. More ``blocks`` make more selective but also more join keys.
    """
    masks = block_masks(distance, blocks)
    key = F.explode(F.array(*[F.struct(F.lit(i).cast("bigint").alias("k"), F.col(column).bitwiseAND(F.lit(m)).alias("v")) for i, m in enumerate(masks)]))
    keyed = prints.select(F.col(column).alias("p"), key.alias("key")).select("key.k", "key.v", "p")
    shared = keyed.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("parts", F.ceil(F.col("n") / cell))
    own = F.pmod(F.xxhash64("p"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    cells = (
        keyed.join(shared, ["k", "v"])
        .select("k", "v", "p", own.alias("own"), other.alias("other"))
        .select("k", "v", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "p")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((5, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.hstack([held, np.stack([c.to_numpy() for c in batch.columns])])
            # The last key may go on in the next batch.
            last = int(np.argmax((rows[:-1] == rows[:-1, -1:]).all(axis=0)))
            held = rows[:, last:]
            if last:
                yield _links(rows[:, :last], distance)
        if held.shape[1]:
            yield _links(held, distance)

    keys = ["k", "v", "x", "y"]
    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, words: int = 4, distance: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest id among the documents that a chain of links
    reaches, the document itself included. Rows with equal ids stay separate texts.
    Texts without words share fingerprint 0 and are linked like any others. A null id
    counts for a component only if it has no other.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(text_col, words).alias("p")).checkpoint(eager=True)
    distinct = prints.groupBy("p").agg(F.min("id").alias("first")).checkpoint(eager=True)
    groups = connected_components(close_pairs(distinct, "p", distance), "a", "b")
    rooted = distinct.join(groups, F.col("p") == F.col("node"), "left").select("p", "first", F.coalesce("component", "p").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("p", "component_id")
    return prints.join(named, "p").select(F.col("id").alias(id_col), F.col("p").alias("fingerprint"), "component_id")
