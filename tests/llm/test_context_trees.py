"""Language identification: code lengths against a plain version, and held-out texts."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import context_trees, jobs
from tests.support import data_dir

TEXTS = [("en", "The cat sat on the mat."), ("en", "the dog and the cat"), ("de", "Die Katze saß auf der Matte"), ("de", "der Hund und die Katze"), (None, "no language"), ("fr", None), ("fr", "")]


def _plain_bits(training, text, least):
    """Code length of a text by one tree, byte by byte."""
    tree = defaultdict(Counter)
    total = 0
    for known in training:
        data = b"\n\n\n" + known.lower().encode()
        total += len(data) - 3
        for i in range(3, len(data)):
            for depth in range(4):
                tree[depth, data[i - depth : i]][data[i]] += 1
    bits, data = 0.0, b"\n\n\n" + text.lower().encode()
    for i in range(3, len(data)):
        for depth in range(3, -1, -1):
            after = tree[depth, data[i - depth : i]]
            kept = {x: n for x, n in after.items() if n >= least * total}
            whole = after.total() + len(after)
            if data[i] in kept:
                bits += math.log2(whole / kept[data[i]])
                break
            bits += math.log2(whole / (whole - sum(kept.values()))) if kept else 0
        else:
            bits += 8
    return bits


@pytest.mark.parametrize("least", [0.0, 0.03])
def test_code_lengths_equal_a_plain_version(spark, least):
    docs = spark.createDataFrame(TEXTS, "lang string, text string")
    trees = context_trees.train(docs, "text", "lang", least)
    assert trees.languages == ["de", "en"]
    for text in ("the matte", "Zürich, 日本", "x", "THE CAT"):
        for size in (5, 1000):
            bits = np.zeros(2)
            for grams, marks, _, _ in context_trees._grams(pa.array([text]), size):
                bits += np.delete(trees.lengths(grams), marks, axis=0).sum(axis=0)
            want = [_plain_bits([t for lang, t in TEXTS if lang == one and t], text, least) for one in trees.languages]
            assert np.allclose(bits, want, rtol=1e-5), text


def test_odd_texts_and_no_languages(spark):
    docs = spark.createDataFrame(TEXTS, "lang string, text string")
    texts = [None, "", "  ", "12, 34!", "\0", "und die", "and the", "the cat " * 300_000, "und die", "é"]
    asked = spark.createDataFrame(list(enumerate(texts)), "lang long, text string")
    found = asked.select("*", context_trees.identify("text", context_trees.train(docs, "text", "lang")).alias("found"))
    rows = found.orderBy("lang").collect()
    assert [r.found.lang for r in rows][:9] == ["und"] * 5 + ["de", "en", "en", "de"]
    assert all(0 <= r.found.score <= 1 for r in rows) and rows[0].found.score == 0
    assert found.limit(0).count() == 0
    nothing = context_trees.train(docs.limit(0), "text", "lang")
    assert asked.where(context_trees.identify("text", nothing)["lang"] != "und").count() == 0


def test_held_out_documents_are_identified(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    found = jobs.identify_languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null")
    # Some documents are half in another language.
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
