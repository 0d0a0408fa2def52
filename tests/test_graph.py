"""Word-graph and PageRank jobs: the worked graph, SQL statements of the results, resume."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import pagerank as pr
from tessera.operators.graph import (endpoint_ids, parse_edge_lines, parse_vertex_lines, triplets, valid_edges,
                                     vertex_attributes, vertex_table, word_counts)
from tessera.plans import graph
from tests.conftest import assert_same, duck, spark_rows

VERTICES = ["1 a,b,c", "2 a", "3 a,b", "4 a,b,c,d", "5 x,y,,", "6 z"]
EDGES = ["1 2", "1 3", "2 3", "2 5", "3 1", "3 3", "4 3", "4 3"]


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no bigint, value string")


@pytest.fixture()
def worked(spark):
    return lines(spark, VERTICES), lines(spark, EDGES)


def test_worked_graph(spark, worked):
    vl, el = worked
    pv, pe = parse_vertex_lines(vl), parse_edge_lines(el)
    trips = triplets(valid_edges(pe), word_counts(vertex_attributes(pv)))
    assert trips.where(F.col("src_words") > F.col("dst_words")).count() == 4
    table = {r.id: r for r in vertex_table(vl, el).collect()}
    assert {i: table[i].n_words for i in table} == {1: 3, 2: 1, 3: 2, 4: 4, 5: 2, 6: 1}
    assert {i: table[i].out_degree for i in table} == {1: 2, 2: 2, 3: 2, 4: 2, 5: 0, 6: 0}
    top = sorted(table.values(), key=lambda r: (-r.out_degree, -(r.n_words or -1), r.id))[0]
    assert top.id == 4


def test_out_degrees_and_mapped_attributes(spark, worked):
    from tessera.operators.graph import map_vertices, out_degrees
    vl, el = worked
    deg = {r.id: r.out_degree for r in out_degrees(valid_edges(parse_edge_lines(el))).collect()}
    assert deg == {1: 2, 2: 2, 3: 2, 4: 2}
    attrs = map_vertices(vertex_attributes(parse_vertex_lines(vl)), n_words_twice=F.col("n_words") * 2)
    assert {r.id: r.n_words_twice for r in attrs.collect()} == {1: 6, 2: 2, 3: 4, 4: 8, 5: 4, 6: 2}


def test_worked_pagerank(spark, worked):
    _vl, el = worked
    edges = valid_edges(parse_edge_lines(el))
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    one = {r.id: round(r.rank, 6) for r in pr.pagerank(ids, edges, 1).collect()}
    two = {r.id: round(r.rank, 6) for r in pr.pagerank(ids, edges, 2).collect()}
    assert one == {1: 0.575, 2: 0.575, 3: 2.275, 4: 0.15, 5: 0.575}
    assert two == {1: 1.116875, 2: 0.394375, 3: 1.733125, 4: 0.15, 5: 0.394375}
    assert {r.id: r.rank for r in pr.pagerank(ids, edges, 0).collect()} == {i: 1.0 for i in range(1, 6)}


def test_hot_sources_are_salted(spark):
    # a star: one source with far more out-edges than a partition's share, plus a chain
    star = [f"0 {d}" for d in range(1, 5001)] + [f"{d} {d + 1}" for d in range(1, 300)]
    edges = valid_edges(parse_edge_lines(lines(spark, star)))
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    message_edges, hot = pr.prepare(ids, edges)
    assert [(r.id, r.n_salt > 1) for r in hot.collect()] == [(0, True)]
    assert message_edges.where("src = 0 AND NOT own").select("salt").distinct().count() > 1
    got = {r.id: r.rank for r in pr.pagerank(ids, edges, 3).collect()}
    assert got.keys() == brute_force_pagerank(star, 3).keys()
    want = brute_force_pagerank(star, 3)
    assert all(abs(got[v] - want[v]) < 1e-12 for v in want)


def brute_force_pagerank(edge_lines, iterations, reset=0.15):
    """Plain Python PageRank with the same update rule, for comparison."""
    pairs = [tuple(int(x) for x in line.split()) for line in edge_lines]
    vertices = {v for p in pairs for v in p}
    out = {v: 0 for v in vertices}
    for s, _d in pairs:
        out[s] += 1
    ranks = {v: 1.0 for v in vertices}
    for _ in range(iterations):
        incoming = {v: 0.0 for v in vertices}
        for s, d in pairs:
            incoming[d] += ranks[s] / out[s]
        ranks = {v: reset + (1 - reset) * incoming[v] for v in vertices}
    return ranks


def test_cycle_keeps_rank_one(spark):
    edges = valid_edges(parse_edge_lines(lines(spark, ["1 2", "2 3", "3 1"])))
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    assert all(abs(r.rank - 1.0) < 1e-12 for r in pr.pagerank(ids, edges, 7).collect())


def test_missing_endpoint_changes_nothing(spark, worked):
    vl, _el = worked
    el = lines(spark, EDGES + ["9 1"])
    pv, pe = parse_vertex_lines(vl), parse_edge_lines(el)
    trips = triplets(valid_edges(pe), word_counts(vertex_attributes(pv)))
    assert trips.where(F.col("src_words") > F.col("dst_words")).count() == 4


def test_rejected_lines(spark):
    # made-up malformed lines for the parser
    bad = lines(spark, ["1", "1 ", "x a", "", "12345678901234567890 a", "+7 a", "-3 b,c"])
    parsed = {r.value: r.reason for r in parse_vertex_lines(bad).collect()}
    assert parsed == {"1": "fields", "1 ": "fields", "x a": "number", "": "fields",
                      "12345678901234567890 a": "number", "+7 a": None, "-3 b,c": None}
    words = {r.value: list(r.words) for r in parse_vertex_lines(lines(spark, ["1 ,", "2 a,,b", "3 a,b,,", "4  a"]))
             .collect()}
    assert words == {"1 ,": [], "2 a,,b": ["a", "", "b"], "3 a,b,,": ["a", "b"], "4  a": [""]}


SQL_CASES = [
    (graph.load_word_graph, graph.LOAD_WORD_GRAPH_SQL),
    (graph.graph_line_rejects, graph.GRAPH_LINE_REJECTS_SQL),
    (graph.edge_triplets, graph.EDGE_TRIPLETS_SQL),
    (graph.larger_source_edges, graph.LARGER_SOURCE_EDGES_SQL),
    (graph.larger_source_edge_count, graph.LARGER_SOURCE_EDGE_COUNT_SQL),
    (graph.edge_word_count_comparison, graph.EDGE_WORD_COUNT_COMPARISON_SQL),
    (graph.dangling_edges, graph.DANGLING_EDGES_SQL),
    (graph.duplicate_vertex_ids, graph.DUPLICATE_VERTEX_IDS_SQL),
    (graph.graph_edge_stats, graph.GRAPH_EDGE_STATS_SQL),
    (graph.degree_distribution, graph.DEGREE_DISTRIBUTION_SQL),
    (graph.top_degree_vertices, graph.TOP_DEGREE_VERTICES_SQL),
    (graph.top_out_degree_vertex, graph.TOP_OUT_DEGREE_VERTEX_SQL),
    (graph.in_neighbor_word_average, graph.IN_NEIGHBOR_WORD_AVERAGE_SQL),
    (graph.pagerank_word_graph, graph.pagerank_word_graph_sql()),
    (graph.pagerank_edge_list, graph.pagerank_edge_list_sql()),
    (graph.top_pagerank_vertices, graph.top_pagerank_vertices_sql()),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("job,sql", SQL_CASES[:9], ids=[j.__name__ for j, _ in SQL_CASES[:9]])
def test_matches_sql_on_odd_rows(spark, odd_folder, job, sql):
    assert_same(job(spark, odd_folder), duck(odd_folder), sql)


def test_pagerank_resumes_with_same_ranks(spark, folder, tmp_out):
    full = spark_rows(graph.pagerank_edge_list(spark, folder, iterations=7, out_dir=os.path.join(tmp_out, "a")))
    graph.pagerank_edge_list(spark, folder, iterations=5, out_dir=os.path.join(tmp_out, "b"), save_every=5)
    resumed = spark_rows(graph.pagerank_edge_list(spark, folder, iterations=7, out_dir=os.path.join(tmp_out, "b")))
    assert resumed == full
    report = spark.read.text(os.path.join(tmp_out, "a", "report")).first().value
    assert report.startswith("(") and report.endswith("))")


def test_convergence_ends_at_pagerank(spark, folder):
    conv = graph.pagerank_convergence(spark, folder, iterations=6).orderBy("step").collect()
    ranks = graph.pagerank_edge_list(spark, folder, iterations=6)
    assert [r.step for r in conv] == list(range(1, 7))
    assert abs(conv[-1].rank_sum - ranks.agg(F.sum("rank")).first()[0]) < 1e-6


def test_convergence_of_every_step(spark):
    """A ring with a side entrance: each step's figures against a plain loop, however often the ranks are saved."""
    made = [(1, 2), (2, 3), (3, 1), (4, 1), (4, 2), (3, 2)]
    out = {v: [b for a, b in made if a == v] for v in range(1, 5)}
    rank, want = dict.fromkeys(out, 1.0), []
    for step in range(1, 6):
        new = {v: 0.15 + 0.85 * sum(rank[u] * out[u].count(v) / len(out[u]) for u in out) for v in out}
        changes = [abs(new[v] - rank[v]) for v in out]
        want.append((step, sum(new.values()), sum(changes), max(changes), 4))
        rank = new
    edges = spark.createDataFrame(made, "src bigint, dst bigint")
    for cut_every in (1, 2, 5):
        got = sorted(map(tuple, pr.convergence(endpoint_ids(edges), edges, 5, cut_every=cut_every).collect()))
        assert [[round(x, 9) for x in row] for row in got] == [[round(x, 9) for x in row] for row in want]


def test_degree_laws(spark, folder):
    dist = graph.degree_distribution(spark, folder)
    stats = graph.graph_edge_stats(spark, folder).first()
    for direction in ("in", "out"):
        d = dist.where(F.col("direction") == direction)
        assert d.agg(F.sum("n_vertices")).first()[0] == stats.n_vertices
        assert d.agg(F.sum(F.col("degree") * F.col("n_vertices"))).first()[0] == stats.n_edges
    top = graph.top_degree_vertices(spark, folder).where("direction = 'out' AND rank = 1").first()
    assert top.id == graph.top_out_degree_vertex(spark, folder).first().id


def test_neighbor_average_report_and_quarantine(spark, folder, tmp_out):
    averages = {r.id: r.avg_words for r in graph.in_neighbor_word_average(spark, folder, out_dir=tmp_out).collect()}
    lines = [r.value for r in spark.read.text(os.path.join(tmp_out, "report")).collect()]
    assert len(lines) == len(averages)
    for line in lines[:50]:
        head, tail = line.split(" has an average of ")
        vertex = int(head.removeprefix("Vertex "))
        assert tail.endswith(" words in its neighborhood")
        assert float(tail.removesuffix(" words in its neighborhood")) == averages[vertex]
    rejects = spark.read.parquet(os.path.join(tmp_out, "rejects"))
    assert set(rejects.columns) == {"file", "line_no", "value", "reason"}
    assert rejects.count() == graph.graph_line_rejects(spark, folder).count()
