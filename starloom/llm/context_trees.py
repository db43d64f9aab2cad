"""Language identification by prediction by partial matching (PPM).

Each language has a context tree: how often each byte followed each context of up to
three bytes in its training texts. A byte seen after the longest context costs the
logarithm of its share there. A byte not seen there costs an escape and is looked up
after the next shorter context, down to a uniform choice of 256. The statistics stay
frozen while texts are scored, so the length of the code that a tree gives to a text is
exact, and the language with the shortest code wins.

The trees count all bytes of all training texts. A branch is kept if it holds at least
a fixed share of its language's bytes; bytes on lesser branches are coded by escapes, as
unseen ones are. That bounds a tree by the share, whatever the size of the corpus, and
with it what is sent to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.slices import slices
from starloom.session import checkpoint_root

DEPTH = 3
#: Least share of a language's bytes on a branch that is kept: at most 2**17 at a depth.
LEAST_SHARE = 2.0**-17
#: The language of texts without a letter, and of all texts if none was learned.
UNKNOWN = "und"
# Code lengths that are held at a time, over all languages.
_LENGTHS = 1 << 22
# Put before every text, so that its first bytes have a context too.
_START = "\n" * DEPTH


def _grams(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The bytes of lower-cased texts, ``size`` at a time, each packed with the three before it.

    Yields the packed bytes, the places among them that hold no text but its start mark,
    the numbers of the texts in this piece, and where each begins.
    """
    texts = pc.binary_join_element_wise(_START, pc.utf8_lower(texts), "").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset + 1 :][: len(texts)]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    begins = np.r_[0, ends[:-1]]
    marks = (begins[:, None] + np.arange(DEPTH)).ravel()
    for first in range(0, int(ends[-1]), size):
        last = min(first + size, int(ends[-1]))
        some = np.r_[np.zeros(max(0, DEPTH - first), np.uint8), data[max(0, first - DEPTH) : last]].astype(np.uint32)
        grams = some[DEPTH:]
        for back in range(1, DEPTH + 1):
            grams = grams | some[DEPTH - back : len(some) - back] << np.uint32(8 * back)
        numbers = np.arange(np.searchsorted(ends, first, "right"), np.searchsorted(ends, last - 1, "right") + 1)
        low, high = np.searchsorted(marks, [first, last])
        yield grams, marks[low:high] - first, numbers, np.maximum(begins[numbers] - first, 0)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for number, lang in enumerate(langs.dictionary):
            texts = batch.column(1).filter(pc.equal(langs.indices, number))
            for first, length in slices(texts, 8 << 20):
                for grams, marks, _, _ in _grams(texts.slice(first, length), 8 << 20):
                    found, times = np.unique(np.delete(grams, marks), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(found)), pa.array(found.astype(np.int64)), pa.array(times)], ["lang", "gram", "n"])


@dataclass
class _Level:
    """One depth of all trees. ``lengths`` has a row for each branch (context and next
    byte) and ``escapes`` one for each context, both a column for each language, in bits."""

    branches: pd.Index
    lengths: np.ndarray
    contexts: pd.Index
    escapes: np.ndarray


@dataclass
class Trees:
    languages: list[str]
    levels: list[_Level]

    def lengths(self, grams: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """Code length of the last byte of each gram of depth + 1 bytes, in each language."""
        if depth < 0:
            return np.full((len(grams), len(self.languages)), 8, np.float32)
        level = self.levels[depth]
        place = level.branches.get_indexer(grams)
        found = level.lengths[place]
        new = np.flatnonzero(place < 0)
        if len(new):
            found[new] = self.escape(grams[new], depth)
        return found

    def escape(self, grams: np.ndarray, depth: int) -> np.ndarray:
        """Code length if the byte is not known after the context of this depth."""
        level = self.levels[depth]
        # The last row stands for contexts that no language has: leaving them is free.
        shorter = grams & np.uint32((1 << 8 * depth) - 1)
        return level.escapes[level.contexts.get_indexer(grams >> np.uint32(8))] + self.lengths(shorter, depth - 1)


def train(docs: DataFrame, text: str, language: str, least_share: float = LEAST_SHARE) -> Trees:
    """Count the training texts and freeze their trees.

    Rows without a text or language teach nothing. ``language`` should hold names of
    languages: each has a tree, and every executor receives all trees.
    """
    checkpoint_root(docs.sparkSession)
    known = docs.select(F.col(language).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null and text != ''")
    grams = known.mapInArrow(_count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint(eager=True)
    total = {row.lang: row.total for row in grams.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    trees = Trees(sorted(total), [])
    if not total:
        return trees
    least = F.create_map(*[F.lit(x) for lang, n in total.items() for x in (lang, n * least_share)])[F.col("lang")]
    for depth in range(DEPTH + 1):
        # The branches of a depth are sums of the longer ones that end in them.
        branches = grams.groupBy("lang", F.col("gram").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1)).alias("gram")).agg(F.sum("n").alias("n"))
        known = F.collect_list(F.when(F.col("n") >= least, F.struct("gram", "n")))
        contexts = branches.groupBy("lang", F.shiftright("gram", 8).alias("context")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct"), known.alias("known"))
        rows = contexts.where(F.size("known") > 0).select("lang", "context", "n", "distinct", F.col("known.gram").alias("grams"), F.col("known.n").alias("times")).toPandas()
        trees.levels.append(_freeze(trees, depth, rows))
    return trees


def _freeze(trees: Trees, depth: int, rows: pd.DataFrame) -> _Level:
    """Turn the counts of one depth into code lengths; shorter depths are frozen already.

    After a context with n bytes, d of them distinct, a byte seen c times has the
    probability c / (n + d); the rest of it is the escape's.
    """
    column = rows["lang"].map({lang: i for i, lang in enumerate(trees.languages)}).to_numpy()
    whole = (rows["n"] + rows["distinct"]).to_numpy(float)
    contexts = pd.Index(np.unique(rows["context"].to_numpy()).astype(np.uint32))
    escapes = np.zeros((len(contexts) + 1, len(trees.languages)), np.float32)
    escapes[contexts.get_indexer(rows["context"].to_numpy(np.uint32)), column] = np.log2(whole / (whole - rows["times"].map(sum).to_numpy(float)))
    sizes = rows["grams"].map(len).to_numpy()
    grams = np.concatenate(rows["grams"].to_list()).astype(np.uint32)
    branches = pd.Index(np.unique(grams))
    level = _Level(branches, np.zeros((0, 0), np.float32), contexts, escapes)
    trees.levels.append(level)
    lengths = trees.escape(branches.to_numpy(), depth)
    trees.levels.pop()
    lengths[branches.get_indexer(grams), np.repeat(column, sizes)] = np.log2(np.repeat(whole, sizes) / np.concatenate(rows["times"].to_list()))
    level.lengths = lengths
    return level


def identify(text: str | Column, trees: Trees) -> Column:
    """Struct with the language of each whole text and its score, the chance (0 to 1) that
    the tree of this language wrote the text rather than another one.

    Texts that are null or have no letter are ``und`` with score 0, as are all texts if no
    language was learned. Of equally short codes the first language by name counts.
    """

    @F.arrow_udf("lang string, score double")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        size = max(1, _LENGTHS // len(trees.languages))
        for texts in batches:
            bits = np.zeros((len(texts), len(trees.languages)))
            for first, length in slices(texts):
                for grams, marks, numbers, begins in _grams(texts.slice(first, length), size):
                    lengths = trees.lengths(grams)
                    lengths[marks] = 0
                    bits[first + numbers] += np.add.reduceat(lengths, begins, axis=0, dtype=np.float64)
            best = bits.argmin(axis=1)
            chance = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            yield pa.StructArray.from_arrays([pa.array(trees.languages, pa.string()).take(pa.array(best)), pa.array(chance)], ["lang", "score"])

    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not trees.languages:
        return unknown
    return F.when(text.rlike(r"\p{L}"), identified(F.coalesce(text, F.lit("")))).otherwise(unknown)
