"""Core, upstream and downstream of directed graphs against trying every path, on random graphs made for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tessera.operators import zones
from tessera.operators.zones import link_zones
from tessera.plans import graph
from tessera.session import materialize
from tests.conftest import spark_rows


def expected(edges: list[tuple[int, int]]) -> list[tuple[int, int, int, str]]:
    ids = {v for e in edges for v in e}
    reach = {v: {v} for v in ids}
    while True:
        wider = {v: reach[v].union(*[reach[b] for a, b in edges if a == v]) for v in ids}
        if wider == reach:
            break
        reach = wider
    group = {v: min(w for w in reach[v] if v in reach[w]) for v in ids}
    sizes = Counter(group.values())
    core = min(sizes, key=lambda g: (-sizes[g], g))

    def zone(v: int) -> str:
        return ("core" if group[v] == core else "upstream" if core in reach[v] else "downstream" if v in reach[core] else "other")
    return sorted((v, group[v], sizes[group[v]], zone(v)) for v in ids)


def made_graph(seed: int, vertices: int, edges: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.randrange(vertices) - 5, rng.randrange(vertices) - 5) for _ in range(edges)]


@pytest.mark.parametrize("seed, vertices, edges, one_task", [(1, 40, 55, 1000), (2, 60, 60, 1000), (3, 30, 90, 1000), (4, 24, 30, 0), (5, 40, 55, 20)])
def test_zones_equal_trying_all_paths(spark, seed, vertices, edges, one_task):
    made = made_graph(seed, vertices, edges)
    found = link_zones(spark.createDataFrame(made + made[:5], "src bigint, dst bigint"), one_task)
    assert sorted(map(tuple, found.collect())) == expected(made)


def test_long_chains_and_empty_graphs(spark):
    chain = spark.range(20_000).selectExpr("id AS src", "id + 1 AS dst")
    assert {tuple(r) for r in link_zones(chain).groupBy("zone", "group_size").count().collect()} == {("core", 1, 1), ("downstream", 1, 20_000)}
    assert link_zones(chain.limit(0)).collect() == []


def test_reversed_edges_swap_the_zones(spark, small_folder):
    from tessera.operators.graph import parse_edge_lines, valid_edges
    from tessera.sources.tables import edge_lines

    edges = valid_edges(parse_edge_lines(edge_lines(spark, small_folder), whitespace=True, skip_comments=True))
    back = link_zones(edges.selectExpr("dst AS src", "src AS dst"))
    swapped = back.replace({"upstream": "downstream", "downstream": "upstream"}, subset=["zone"])
    assert spark_rows(swapped) == spark_rows(graph.link_graph_zones(spark, small_folder))


def test_passes_broadcast_no_table_of_vertices(spark, monkeypatch):
    plans = []

    def saved(df, name="table"):
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return materialize(df, name)
    monkeypatch.setattr(zones, "materialize", saved)
    made = made_graph(6, 40, 55)
    found = link_zones(spark.createDataFrame(made, "src bigint, dst bigint"), 0)
    assert sorted(map(tuple, found.collect())) == expected(made)
    joins = [plan for name, plan in plans if name in ("least", "links", "labels", "group-links") and "Join" in plan]
    assert joins and not any("Broadcast" in plan for plan in joins)
