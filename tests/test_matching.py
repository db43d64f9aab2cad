"""Fuzzy matching and clusters against brute-force references."""

from __future__ import annotations

import copy
import unicodedata

from starloom.plans import matching
from tests.seed import seed_rows, write_extracts


def _norm(s):
    return None if s is None else " ".join(unicodedata.normalize("NFC", s).split()).lower()


def _clusters(patrons):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    first = {}
    for pid, last, first_name, street, loc in patrons:
        if loc is None or pid is None:
            continue
        keys = []
        if _norm(last) is not None and _norm(first_name) is not None:
            keys.append(("n", loc, _norm(last), _norm(first_name)))
        if _norm(street) is not None:
            keys.append(("a", loc, _norm(street)))
        for k in keys:
            if k in first:
                a, b = find(first[k]), find(pid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = pid
    groups = {}
    for p in list(parent):
        groups.setdefault(find(p), []).append(p)
    return sorted((p, min(g), len(g)) for g in groups.values() if len(g) > 1 for p in g)


def _odd_people():
    # Made-up people for the test: case, space and Unicode variants, chains.
    d = copy.deepcopy(seed_rows())
    d["patrons"] += [
        (200, "SMITH", " jane ", None, 3),  # same person as 100 by name
        (201, "Other", "Person", "123  main street", 3),  # same address as 100
        (202, "Other", "Person", "9 Elm", 3),  # chains to 201 by name
        (203, "Smith", "Jane", None, 4),  # other place: no link
        (204, "Müller", "Anna", None, 3),
        (205, "Müller", "ANNA", None, 3),
        (206, "Solo", None, None, None),
    ]
    d["locations"] += [(5, " enns ", "UPPER AUSTRIA", "4470"), (6, "Enns", None, "4470"), (7, "Énns", "X", "1"), (8, "Énns", "x", "1")]
    return d


def test_patron_clusters_match_union_find(spark, tmp_path):
    data = _odd_people()
    folder = write_extracts(spark, str(tmp_path / "p"), data)
    got = sorted(tuple(r) for r in matching.patron_duplicate_clusters(spark, folder).collect())
    assert got == _clusters(data["patrons"])
    assert (202, 100, 4) in got and (205, 204, 2) in got


def test_location_duplicates_match_brute_force(spark, tmp_path):
    data = _odd_people()
    folder = write_extracts(spark, str(tmp_path / "l"), data)
    groups = {}
    for lid, city, state, zip_code in data["locations"]:
        if None in (city, state, zip_code):
            continue
        groups.setdefault((_norm(city), _norm(state), _norm(zip_code)), []).append(lid)
    want = sorted((i, min(g)) for g in groups.values() if len(g) > 1 for i in g)
    got = sorted(tuple(r) for r in matching.location_duplicates(spark, folder).collect())
    assert got == want == [(1, 1), (5, 1), (7, 7), (8, 7)]


def test_normalised_patron_map_merges_variants(spark, tmp_path):
    data = _odd_people()
    folder = write_extracts(spark, str(tmp_path / "n"), data)
    got = dict(tuple(r) for r in matching.patron_key_map_normalized(spark, folder).collect())
    assert got[200] == got[100]
    assert got[205] == got[204]
    assert 206 not in got


def test_normalised_library_map(spark, tmp_path):
    from starloom.plans import dimensional

    data = copy.deepcopy(seed_rows())
    # Made-up variants of a library name for the test.
    data["library"] += [(4, "  STADTBIBLIOTHEK ", 1), (5, "Stadt" + "bibliothek", None), (6, "Schul­bibliothek HTL", 2)]
    folder = write_extracts(spark, str(tmp_path / "libs"), data)
    got = dict(tuple(r) for r in matching.library_key_map_normalized(spark, folder).collect())
    exact = dict(tuple(r) for r in dimensional.library_key_map(spark, folder).collect())
    assert got[4] == got[1] == 1
    assert 5 not in got
    assert got[6] != got[2]
    assert all(k in got and got[k] <= v for k, v in exact.items())
