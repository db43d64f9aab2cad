"""Logistic regression on rows in memory or held by Spark, and bounded samples of labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents: ``text`` and the columns of ``labels``.

    The sample is the same in every run: the labels whose keys have the smallest
    hashes. Its size is the bound that allows sending it to all executors.
    """
    chosen = labels.where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(rows)
    return docs.select(key, text).join(F.broadcast(chosen), key)


def sigmoid(x):
    return 0.5 * (1 + np.tanh(x / 2))


def fit_logistic(rows: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression without intercept, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = sigmoid(rows @ weights)
        slope = rows.T @ (chance - target) + penalty * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max(initial=0) < 1e-6:
            break
    return weights


def fit_preferences(differences: DataFrame, scale: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights under which the differences ``x`` (array of doubles), each divided by
    ``scale``, are surely positive: the logistic regression above with every target 1.

    Every row counts in every step. Spark adds up the slopes and curvatures, so only
    their sums reach the driver.
    """
    width = len(scale)
    weights = np.zeros(width)
    for _ in range(steps):

        def add_up(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((width + 1, width))
            for batch in batches:
                rows = batch.column(0).flatten().to_numpy().reshape(-1, width) / scale
                chance = sigmoid(rows @ weights)
                sums[0] += rows.T @ (chance - 1)
                sums[1:] += (rows * (chance * (1 - chance))[:, None]).T @ rows
            yield pa.RecordBatch.from_arrays([pa.array(range(sums.size), pa.int32()), pa.array(sums.ravel())], ["place", "x"])

        totals = differences.select("x").mapInArrow(add_up, "place int, x double").groupBy("place").agg(F.sum("x").alias("x"))
        sums = np.array([r.x for r in sorted(totals.collect())]).reshape(-1, width)
        step = np.linalg.solve(sums[1:] + penalty * np.eye(width), sums[0] + penalty * weights)
        weights = weights - step
        if np.abs(step).max(initial=0) < 1e-6:
            break
    return weights
