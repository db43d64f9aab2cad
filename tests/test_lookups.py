"""Lookup semantics: null or drop on a miss, error or smallest on several matches."""

from __future__ import annotations

import pytest

from starloom.operators.lookups import build_key_map, canonical_keys, lookup


def test_lookup_modes(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z"), (4, None)], "tid long, k string")
    dim = spark.createDataFrame([(10, "a"), (11, "b"), (12, "b")], "id long, k string")
    got = {r.tid: r.v for r in lookup(facts, dim, {"k": "k"}, "id", "v", on_missing="null", on_ambiguous="min").collect()}
    assert got == {1: 10, 2: 11, 3: None, 4: None}
    dropped = {r.tid for r in lookup(facts, dim, {"k": "k"}, "id", "v", on_missing="drop", on_ambiguous="min").collect()}
    assert dropped == {1, 2}
    only_a = facts.where("k = 'a'")
    assert [r.v for r in lookup(only_a, dim, {"k": "k"}, "id", "v").collect()] == [10]
    with pytest.raises(Exception, match="ambiguous"):
        lookup(facts, dim, {"k": "k"}, "id", "v").collect()


def test_key_map_merges_namesakes_and_never_matches_null(spark):
    dim = spark.createDataFrame([(5, "x", "p"), (3, "x", "p"), (4, None, "p")], "id long, a string, b string")
    assert sorted(tuple(r) for r in canonical_keys(dim, ["a", "b"]).collect()) == [("x", "p", 3)]
    src = spark.createDataFrame([(1, "x", "p"), (2, None, "p")], "sid long, a string, b string")
    assert [tuple(r) for r in build_key_map(src, "sid", dim, ["a", "b"]).collect()] == [(1, 3)]
