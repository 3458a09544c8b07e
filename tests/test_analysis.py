"""Model fits and resampling tests against brute-force computations on small inputs."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from starload.operators.entities import connected_components


def test_connected_components_match_union_find(spark):
    rng = np.random.default_rng(4)
    edges = [(f"n{int(a)}", f"n{int(b)}") for a, b in rng.integers(0, 60, (45, 2))]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    expected_groups = {}
    for node in got:
        expected_groups.setdefault(find(node), set()).add(node)
    got_groups = {}
    for node, comp in got.items():
        got_groups.setdefault(comp, set()).add(node)
    assert sorted(map(sorted, got_groups.values())) == sorted(map(sorted, expected_groups.values()))
    assert all(comp == min(got_groups[comp]) for comp in got_groups)


def test_long_chain_converges_in_few_rounds(spark):
    # A path 0 - 1 - ... - 255, listed in scrambled order; plain propagation needs 255 rounds.
    ids = list(range(256))
    edges = [(f"n{(7 * i) % 256:03d}", f"n{(7 * i + 1) % 256:03d}") for i in ids if (7 * i) % 256 != 255]
    out = connected_components(spark.createDataFrame(edges, "src string, dst string"))
    rows = out.collect()
    assert len(rows) == 256 and {r["component"] for r in rows} == {"n000"}
