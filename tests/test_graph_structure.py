"""Triangles and connected components against plain Python on random graphs made for the tests."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.components import components
from tessera.operators.graph import endpoint_ids
from tessera.operators.triangles import triangle_counts
from tessera.plans import graph
from tests.conftest import assert_same, duck, spark_rows


def random_edges(seed: int, vertices: int, edges: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    found = [(rng.randrange(vertices), rng.randrange(vertices) ** 2 % vertices) for _ in range(edges)]
    return found + found[:10] + [(b, a) for a, b in found[:10]] + [(vertices + 5, vertices + 5)]


def counted_triangles(edges: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    near: dict[int, set[int]] = {v: set() for e in edges for v in e}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return [(v, len(n), sum(b in near[a] for a, b in itertools.combinations(n, 2))) for v, n in near.items()]


@pytest.mark.parametrize("seed, vertices, edges", [(1, 40, 200), (2, 300, 500), (3, 12, 100)])
def test_triangles_equal_trying_all_pairs(spark, seed, vertices, edges):
    made = random_edges(seed, vertices, edges)
    df = spark.createDataFrame(made, "src bigint, dst bigint")
    assert sorted(map(tuple, triangle_counts(endpoint_ids(df), df).collect())) == sorted(counted_triangles(made))


def test_a_hub_never_pairs_its_neighbours(spark):
    """A star of 100,000 leaves has five billion pairs of neighbours; two leaves are joined as well."""
    star = spark.range(1, 100_001).select(F.lit(0).cast("bigint").alias("src"), F.col("id").alias("dst"))
    edges = star.unionByName(spark.createDataFrame([(7, 8)], "src bigint, dst bigint"))
    found = triangle_counts(endpoint_ids(edges), edges).where("n_triangles > 0 OR n_neighbors > 1")
    assert sorted(map(tuple, found.collect())) == [(0, 100_000, 1), (7, 2, 1), (8, 2, 1)]


def test_triangles_in_sql(spark, small_folder):
    assert_same(graph.triangle_counts(spark, small_folder), duck(small_folder), graph.TRIANGLE_COUNTS_SQL)


@pytest.mark.parametrize("one_task", [0, 100, 1_000_000])
def test_components_equal_union_find(spark, one_task):
    made = random_edges(4, 400, 230) + [(500 + i, 501 + i) for i in range(60)]
    alone = [900, 901]
    root = {v: v for v in [v for e in made for v in e] + alone}

    def find(v: int) -> int:
        while root[v] != v:
            v = root[v]
        return v

    for a, b in made:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    members: dict[int, list[int]] = {}
    for v in root:
        members.setdefault(find(v), []).append(v)
    want = [(v, c, len(vs)) for c, vs in members.items() for v in vs]
    edges = spark.createDataFrame(made, "src bigint, dst bigint")
    ids = spark.createDataFrame([(v,) for v in root], "id bigint")
    assert sorted(map(tuple, components(ids, edges, one_task).collect())) == sorted(want)


def test_both_ends_of_every_edge_share_a_component(spark, small_folder, tmp_out):
    found = graph.connected_components(spark, small_folder).cache()
    graph.load_word_graph(spark, small_folder, tmp_out)
    edges = spark.read.parquet(f"{tmp_out}/edges")
    src, dst = (found.select(F.col("id").alias(c), F.col("component").alias(f"{c}_component")) for c in ("src", "dst"))
    assert edges.join(src, "src").join(dst, "dst").where("src_component = dst_component").count() == edges.count()
    assert found.count() == spark.read.parquet(f"{tmp_out}/vertices").count()
    assert found.where("component > id").count() == 0


@pytest.mark.parametrize("stop", [0, 3, 10])
def test_resumed_ranks_in_sql(spark, small_folder, stop):
    got = graph.pagerank_edge_list_resume_check(spark, small_folder, stop=stop)
    assert_same(got, duck(small_folder), graph.pagerank_edge_list_resume_check_sql(stop=stop))


def test_report_from_files_equals_the_jobs_on_tables(spark, small_folder, tmp_out):
    for name, parts in (("vertex_lines", 1), ("edge_lines", 3)):
        spark.read.parquet(f"{small_folder}/{name}.parquet").repartition(parts).select("value").write.text(f"{tmp_out}/{name}")
    report = graph.word_graph_report(spark, f"{tmp_out}/vertex_lines", f"{tmp_out}/edge_lines", out_dir=f"{tmp_out}/out")
    assert spark_rows(report.where("n_words IS NOT NULL").select("id", "n_words", "out_degree")) == spark_rows(
        graph.load_word_graph(spark, small_folder).where("n_words IS NOT NULL").select("id", "n_words", "out_degree"))
    assert spark_rows(report.where("avg_words IS NOT NULL").select("id", "avg_words")) == spark_rows(
        graph.in_neighbor_word_average(spark, small_folder).select("id", "avg_words"))
    assert spark_rows(report.where("rank IS NOT NULL").select("id", "rank")) == spark_rows(
        graph.pagerank_edge_list(spark, small_folder).select("id", "rank"))
    assert spark.read.text(f"{tmp_out}/out/report").count() == report.count()
    rejects = spark.read.parquet(f"{tmp_out}/out/rejects")
    assert rejects.count() == graph.graph_line_rejects(spark, small_folder).count() > 0
