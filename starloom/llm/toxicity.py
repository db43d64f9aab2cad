"""Toxicity categories by a chain of classifiers.

The categories are predicted one after another. Each has a linear model over the terms
of a text, and over the chances that the chain has given to the categories before it,
since toxic texts often fall under several. In training these chances are predicted
out of fold, by models that have not seen the document, so later models learn how far
earlier ones can be trusted on new texts.

Terms are lower-cased words and their first four and five letters, which catch the
forms of one stem. The terms in use are those whose shares among toxic and other
documents differ by more than chance in a bounded sample of labelled documents, up to
a limit that bounds the work of fitting.

Labels often say only that a text is toxic. Kinds of toxic texts can then be learned as
further categories at the head of the chain: texts are told apart by the terms in
which toxic texts differ most from each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.training import SAMPLE_ROWS, fit_logistic, labelled_sample, sigmoid

_WORD = re.compile(r"\w+")
_PREFIXES = (4, 5)
# How many standard errors apart a term's two shares must be. Tens of thousands of terms
# are compared, so chance alone reaches four.
APART = 5.0
TERMS = 200


def terms(text: str | None) -> set[str]:
    """The distinct terms of a whole text; prefixes end in an asterisk."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({f"{word[:n]}*" for word in words if len(word) > n} for n in _PREFIXES))


@dataclass
class Chain:
    """Terms, and per category the weights of 1, the terms and the earlier chances."""

    categories: list[str]
    terms: dict[str, int]
    weights: list[np.ndarray]

    def chances(self, rows: np.ndarray) -> np.ndarray:
        rows = np.c_[np.ones(len(rows)), rows]
        for weights in self.weights:
            rows = np.c_[rows, sigmoid(rows @ weights)]
        return rows[:, 1 + len(self.terms) :]


def _telling_terms(sample: DataFrame, toxic: Column, limit: int) -> dict[str, float]:
    """Terms whose shares among toxic and other documents surely differ, the surest first,
    and by how many standard errors; above 0 if toxic documents have them more often."""
    found = F.udf(lambda text: list(terms(text)), "array<string>", useArrow=True)
    totals = sample.agg(F.count(F.when(toxic, 1)).alias("bad"), F.count(F.lit(1)).alias("all")).first()
    bad, good = max(1, totals["bad"]), max(1, totals["all"] - totals["bad"])
    counts = sample.select(toxic.cast("int").alias("toxic"), F.explode(found("text")).alias("term")).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("b"), F.count(F.lit(1)).alias("n")).where("n >= 3")
    share = F.col("n") / (bad + good)
    error = F.sqrt((share * (1 - share) + 1e-9) * (1 / bad + 1 / good))
    apart = ((F.col("b") / bad - (F.col("n") - F.col("b")) / good) / error).alias("apart")
    return {r.term: r.apart for r in counts.select("term", apart).where(F.abs("apart") >= APART).orderBy(F.abs("apart").desc(), "term").limit(limit).collect()}


def _two_kinds(toxic: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Split the toxic rows by the direction in which their terms differ most."""
    own = rows[toxic]
    if len(own) < 2 or not own.shape[1]:
        return [toxic, np.zeros_like(toxic)]
    own = own - own.mean(axis=0)
    direction = np.linalg.eigh(own.T @ own)[1][:, -1]
    direction = direction * np.sign(direction[np.abs(direction).argmax()])
    first = np.zeros_like(toxic)
    first[toxic] = own @ direction > 0
    return [first, toxic & ~first]


def train(docs: DataFrame, labels: DataFrame, key: str, text: str, categories: Sequence[str], rows: int = SAMPLE_ROWS, folds: int = 5, kinds: bool = False, limit: int = TERMS) -> Chain:
    """Learn from at most ``rows`` labelled documents.

    ``labels`` has one column per category, true, false or null (not labelled: counts as
    false). ``categories`` names them in the order of the chain. With ``kinds``, two
    learned kinds of toxic texts, ``kind_1`` and ``kind_2``, come before them. ``limit``
    is the largest number of terms; the time to fit grows with its square.
    """
    sample = labelled_sample(docs, labels, key, text, rows).select(F.col(key).alias("key"), F.col(text).alias("text"), *[F.coalesce(F.col(c).cast("boolean"), F.lit(False)).alias(c) for c in categories])
    telling = _telling_terms(sample, F.greatest(*categories, F.lit(False)), limit)
    chosen = {term: i for i, term in enumerate(telling)}
    present = F.udf(lambda text: [chosen[t] for t in terms(text) & chosen.keys()], "array<int>", useArrow=True)
    found = sample.select("key", *categories, present("text").alias("present")).orderBy("key").collect()
    x = np.zeros((len(found), 1 + len(chosen)))
    x[:, 0] = 1
    for i, row in enumerate(found):
        x[i, [1 + t for t in row.present]] = 1
    targets = {c: np.array([row[c] for row in found], bool) for c in categories}
    if kinds:
        marks = x[:, 1:][:, np.array([apart > 0 for apart in telling.values()], bool)]
        one, two = _two_kinds(np.any(list(targets.values()), axis=0), marks)
        targets = {"kind_1": one, "kind_2": two, **targets}
    fold, weights = np.arange(len(found)) % folds, []
    for target in targets.values():
        unseen = np.zeros(len(found))
        for out in range(folds):
            unseen[fold == out] = sigmoid(x[fold == out] @ fit_logistic(x[fold != out], target[fold != out]))
        weights.append(fit_logistic(x, target))
        x = np.c_[x, unseen]
    return Chain(list(targets), chosen, weights)


def chances(text: str | Column, model: Chain) -> Column:
    """Struct with the chance of each category for each whole text; null counts as empty."""

    @F.arrow_udf(", ".join(f"`{c}` double" for c in model.categories))
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.zeros((len(texts), len(model.terms)))
            for i, text in enumerate(texts):
                rows[i, [model.terms[t] for t in terms(text.as_py()) & model.terms.keys()]] = 1
            yield pa.StructArray.from_arrays([pa.array(c) for c in model.chances(rows).T], model.categories)

    return predicted(F.col(text) if isinstance(text, str) else text)
