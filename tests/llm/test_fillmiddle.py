"""Fill-in-the-middle against a version that treats one text at a time."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import fillmiddle, jobs
from tests.support import data_dir

ODD_TEXTS = [
    None, "", " ", "a", "word", "two words", "\n", "\0", "é", "abcéxyz", "日本語 text", "🙂🙃 👩‍👩‍👧", "ends with space ", "<", "a <P> mark", "<S>", "x<M>", "<P", "P>", "<S> <P> <M>",
    "<<S <P >", "ÿ\x7f\x80 ", "x" * 5000, "long text, " * 30_000, "same", "same",
]


def _plain(text, one, two, plain, swapped):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    first, last = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:last], units[last:]))
    if plain or not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    if swapped:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_a_plain_version_and_can_be_restored(spark):
    draws = [(7 * i % 13, 5 * i % 11 + i * 10**6, i % 7 == 3, i % 3 == 0) for i in range(3 * len(ODD_TEXTS))]
    rows = [(i, ODD_TEXTS[i % len(ODD_TEXTS)], *draws[i], "kept") for i in range(len(draws))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, one long, two long, plain boolean, swapped boolean, n string")
    made = docs.withColumn("made", fillmiddle.rearrange("text", (F.col("one"), F.col("two")), F.col("plain"), F.col("swapped")))
    for row in made.withColumn("back", fillmiddle.restore("made.output", "made.form")).collect():
        assert tuple(row.made) == _plain(row.text, row.one, row.two, row.plain, row.swapped), repr(row.text)
        assert row.back == (row.text or "") and row.n == "kept"
    assert made.limit(0).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=4), st.integers(0, 2**32), st.integers(0, 2**32))
def test_parts_of_any_text(texts, one, two):
    counts, parts = fillmiddle._parts(pa.array(texts), [np.full(len(texts), x) for x in (one, two)])
    for text, n, *cut in zip(texts, counts.tolist(), *(part.to_pylist() for part in parts), strict=True):
        want = _plain(text.replace("<", "("), one, two, False, False)
        assert (n, "".join(cut)) == (want[0], text)
        assert not text or (len(cut[0]), len(cut[1])) == want[2:4]


def test_documents_are_cut_by_their_ids(spark):
    folder = data_dir("odd")

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = []
    for row in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect():
        drawn = hashlib.sha256(f"1:{row.doc_id}".encode()).hexdigest()
        one, two, plain, swapped = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
        n, form, prefix, middle, output = _plain(row.text, one, two, plain % 100 >= 90, swapped % 100 < 20)
        want.append((row.doc_id, n, form, prefix, middle, digest(output), digest(row.text or "")))
    assert sorted(map(tuple, jobs.rearrange_documents(spark, folder).collect())) == sorted(want)
