"""Text quality by Bradley-Terry ranking.

The model gives every document a strength, linear in features of its writing, such
that the chance that one document is preferred to another is the logistic function of
the difference of their strengths. It is learned from pairs of a good and a bad
document. A quantile of the strengths of labelled documents, the share of bad ones
among them, is the threshold between the two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.training import fit_preferences, sigmoid
from starloom.operators.keys import assign_keys
from starloom.session import checkpoint_root

_KINDS = np.zeros(256, np.int64)
for _kind, _characters in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n", b".,;:'\"?()-"), 1):
    _KINDS[list(_characters)] = _kind
_KINDS[128:] = 6  # bytes of other letters; what is left (0) are symbols


def features(text: str | None) -> list[float]:
    """What describes the writing of a whole text, each between 0 and about 1."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    kinds = np.bincount(_KINDS, counts, minlength=7)
    words = text.split()
    size, count = max(1, kinds.sum()), max(1, len(words))
    letters = max(1, kinds[1] + kinds[2] + kinds[6])
    symbol = counts[_KINDS == 0].max()
    repeated = sum(map(str.__eq__, words, words[1:]))
    return [
        math.log1p(len(words)) / 10,
        *np.sqrt(kinds[[0, 3, 4, 5]] / size).tolist(),
        math.sqrt(kinds[2] / letters),
        math.sqrt(symbol / size),
        math.sqrt(repeated / count),
        len(set(words)) / count,
        min(1.0, len(text) / count / 20),
    ]


@dataclass
class Ranking:
    """Weights of standardised features, and the strength at the threshold."""

    centre: np.ndarray
    weights: np.ndarray
    cut: float

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.centre) @ self.weights


def train(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, opponents: int = 5) -> Ranking:
    """Learn from every labelled document (1 good, 0 bad, null: left out).

    Each document of the more frequent kind is compared to ``opponents`` of the other
    kind, which take turns. Without both kinds of labels all documents are equally
    strong and above the threshold.
    """
    checkpoint_root(docs.sparkSession)
    describe = F.udf(features, "array<double>", useArrow=True)
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("good"))
    # Texts are described before the join, so that it moves only their features.
    labelled = docs.select(key, describe(text).alias("x")).join(known, key).checkpoint(eager=True)
    width = len(features(""))
    x = [F.col("x")[i] for i in range(width)]
    total, good, *moments = labelled.agg(F.count(F.lit(1)), F.sum("good"), *map(F.avg, x), *map(F.stddev_pop, x)).first()
    if not good or good == total:
        return Ranking(np.zeros(width), np.zeros(width), -1.0)
    centre, scale = np.array(moments[:width]), np.array(moments[width:]) + 1e-6
    weights = fit_preferences(_differences(labelled, key, total - good, good, opponents), scale) / scale
    strength = sum((x[i] - float(centre[i])) * float(weights[i]) for i in range(width))
    place = (total - 1) * (total - good) / total
    ranked = assign_keys(labelled.select(strength.alias("strength")), ["strength"], start=0)
    around = [r.strength for r in ranked.where(F.col("id").isin(math.floor(place), math.ceil(place))).orderBy("id").collect()]
    # Documents as strong as the threshold are above it, however sums are rounded.
    return Ranking(centre, weights, float(np.interp(place % 1, [0, 1], [around[0], around[-1]])) - 1e-9)


def _differences(labelled: DataFrame, key: str, bad: int, good: int, opponents: int) -> DataFrame:
    """Features of good documents less those of the bad ones they are compared to."""
    # Hashes shuffle the documents; bad ones have the numbers below ``bad``.
    numbered = assign_keys(labelled, ["good", F.xxhash64(key), key, "x"], "number", start=0)
    worse = numbered.where("good = 0").select("number", "x")
    better = numbered.where("good = 1").select((F.col("number") - bad).alias("number"), "x")
    many, few = (better, worse) if good >= bad else (worse, better)
    turns = F.explode(F.array(*[(F.col("number") + i) % min(good, bad) for i in range(opponents)]))
    pairs = many.select(F.col("x").alias("many"), turns.alias("number")).join(few.withColumnRenamed("x", "few"), "number")
    high, low = ("many", "few") if good >= bad else ("few", "many")
    return pairs.select(F.zip_with(high, low, lambda a, b: a - b).alias("x")).checkpoint(eager=True)


def score(text: str | Column, model: Ranking, threshold: float = 0.3) -> Column:
    """Quality of each whole text between 0 and 1; ``threshold`` is the score at the cut.

    A null text counts as an empty one.
    """
    base = math.log(threshold / (1 - threshold))

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.array([features(x.as_py()) for x in texts]).reshape(len(texts), -1)
            yield pa.array(sigmoid(model.strengths(rows) - model.cut + base)) if len(texts) else pa.array([], pa.float64())

    return scored(F.col(text) if isinstance(text, str) else text)
