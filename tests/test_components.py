"""Connected components against union-find, chains and hubs included."""

from __future__ import annotations

import random

from lexirank.operators.components import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in parent}


def components(spark, edges):
    df = spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    return {r.vertex: r.label for r in connected_components(df).collect()}


def test_a_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(130)]
    assert set(components(spark, chain).values()) == {0}


def test_random_graph_hub_repeats_and_loops(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
    edges += edges[:9] + [(500, i) for i in range(300, 340)] + [(900, 900)]
    assert components(spark, edges) == union_find(edges)


def test_no_edges(spark):
    assert components(spark, []) == {}
