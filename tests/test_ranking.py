"""Parallel ranking and properties that must not depend on partitioning or iteration count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import pagerank as pr
from tessera.operators.graph import parse_edge_lines, valid_edges
from tessera.operators.ranking import global_rank
from tests.conftest import spark_rows


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_rank_matches_sorting(spark, partitions):
    rng = random.Random(partitions)
    # one key holds a third of the rows
    rows = [(("hot" if i % 3 == 0 else f"k{rng.randrange(7)}"), rng.randrange(50), i) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, score int, id int").repartition(partitions)
    ranked = global_rank(df, [F.col("score").desc(), F.col("id").asc()], partition_by=("key",))
    got = {(r.key, r.id): r["rank"] for r in ranked.collect()}
    want = {}
    for key in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == key), key=lambda r: (-r[1], r[2]))
        for position, r in enumerate(members, start=1):
            want[(key, r[2])] = position
    assert got == want
    overall = global_rank(df, [F.col("id").asc()])
    assert sorted(r["rank"] for r in overall.collect()) == list(range(1, 601))


def test_pagerank_does_not_depend_on_partitioning(spark):
    edges_text = [f"{i} {(i * 7 + 3) % 40}" for i in range(40)] + [f"{i} {(i + 1) % 40}" for i in range(40)]
    lines = spark.createDataFrame(list(enumerate(edges_text)), "line_no bigint, value string")
    edges = valid_edges(parse_edge_lines(lines))
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    one = spark_rows(pr.pagerank(ids.repartition(1), edges.repartition(1), 6))
    many = spark_rows(pr.pagerank(ids.repartition(7), edges.repartition(5), 6))
    assert one == many


def test_plan_stays_bounded_across_iterations(spark):
    edges_text = [f"{i} {(i * 3 + 1) % 25}" for i in range(25)]
    lines = spark.createDataFrame(list(enumerate(edges_text)), "line_no bigint, value string")
    edges = valid_edges(parse_edge_lines(lines))
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    sizes = {}
    for s, ranks, _edges in pr.steps(ids, edges, 23):
        if s in (8, 18):
            sizes[s] = len(ranks._jdf.queryExecution().analyzed().toString())
    # three steps after a cut, the plan is the same size however many steps came before
    assert sizes[18] <= sizes[8] * 1.2
