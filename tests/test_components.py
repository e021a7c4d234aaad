"""Connected components against a union-find over the same edges."""

from __future__ import annotations

import random

from hypemeter.operators.components import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent}


def _components(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_random_graph(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(7, 7), (7, 7)]
    assert _components(spark, edges) == _expected(edges)


def test_long_chain_towards_a_local_minimum(spark):
    edges = [(0, 1000)] + [(i + 1, i) for i in range(1, 1000)]
    assert set(_components(spark, edges).values()) == {0}


def test_empty_and_null_edges(spark):
    assert _components(spark, [(None, 1), (2, None)]) == {}
