"""Word-graph jobs over ``vertex_lines`` and ``edge_lines``, and PageRank jobs.

The word graph's files split at single spaces; the plain edge list splits at runs of
whitespace and skips empty and ``#`` lines. Invalid lines are left out of every result and can
be quarantined with their line number and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import pagerank as pr
from tessera.operators import triangles
from tessera.operators.components import components
from tessera.operators.graph import (aggregate_messages, degrees, endpoint_ids, parse_edge_lines,
                                     parse_vertex_lines, triplets, valid_edges, vertex_attributes,
                                     vertex_table, vertex_table_parsed, word_counts)
from tessera.operators.iterative import StepStore
from tessera.operators.ranking import small_rank
from tessera.operators.zones import link_zones
from tessera.session import job_dir, materialize
from tessera.sources.graph import (graph_lines, write_average_report, write_line_rejects, write_rank_report,
                                   write_vertex_report)
from tessera.sources.tables import edge_lines, vertex_lines

# Parsing of both files in SQL, shared by the statements below.
_GRAPH_SQL = """
vf AS (SELECT line_no, value, string_split(rtrim(value, ' '), ' ') AS f FROM vertex_lines),
ef AS (SELECT line_no, value, string_split(rtrim(value, ' '), ' ') AS f FROM edge_lines),
vv AS (SELECT line_no, CAST(f[1] AS BIGINT) AS id,
              CASE WHEN f[2] = '' THEN [''] WHEN rtrim(f[2], ',') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(f[2], ','), ',') END AS words
       FROM vf WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL),
ev AS (SELECT line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst FROM ef
       WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL),
vtx AS (SELECT id, max(words) AS words, CAST(len(max(words)) AS BIGINT) AS n_words, count(*) AS n_lines
        FROM vv GROUP BY id),
deg AS (SELECT id, sum(o) AS out_degree, sum(i) AS in_degree FROM (
          SELECT src AS id, 1 AS o, 0 AS i FROM ev UNION ALL SELECT dst AS id, 0 AS o, 1 AS i FROM ev) GROUP BY id),
allv AS (SELECT coalesce(v.id, d.id) AS id, v.words, v.n_words, coalesce(v.n_lines, 0) AS n_lines,
                coalesce(d.out_degree, 0) AS out_degree, coalesce(d.in_degree, 0) AS in_degree
         FROM vtx v FULL JOIN deg d ON v.id = d.id),
trip AS (SELECT e.line_no, e.src, e.dst, s.n_words AS src_words, d.n_words AS dst_words
         FROM ev e LEFT JOIN vtx s ON e.src = s.id LEFT JOIN vtx d ON e.dst = d.id)
"""

LOAD_WORD_GRAPH_SQL = f"""WITH {_GRAPH_SQL}
SELECT id, words, n_words, CAST(n_lines AS BIGINT) n_lines, CAST(out_degree AS BIGINT) out_degree,
       CAST(in_degree AS BIGINT) in_degree FROM allv"""

GRAPH_LINE_REJECTS_SQL = """
WITH vf AS (SELECT line_no, value, string_split(rtrim(value, ' '), ' ') AS f FROM vertex_lines),
ef AS (SELECT line_no, value, string_split(rtrim(value, ' '), ' ') AS f FROM edge_lines),
r AS (
  SELECT 'vertex' AS source, line_no, value,
         CASE WHEN len(f) < 2 THEN 'fields'
              WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'number' END AS reason
  FROM vf
  UNION ALL
  SELECT 'edge', line_no, value,
         CASE WHEN len(f) < 2 THEN 'fields'
              WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL
                OR NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'number' END
  FROM ef)
SELECT * FROM r WHERE reason IS NOT NULL
"""

EDGE_TRIPLETS_SQL = f"WITH {_GRAPH_SQL} SELECT * FROM trip"

LARGER_SOURCE_EDGES_SQL = f"WITH {_GRAPH_SQL} SELECT * FROM trip WHERE src_words > dst_words"

LARGER_SOURCE_EDGE_COUNT_SQL = f"""WITH {_GRAPH_SQL}
SELECT CAST(count(*) AS BIGINT) AS n_edges FROM trip WHERE src_words > dst_words"""

EDGE_WORD_COUNT_COMPARISON_SQL = f"""WITH {_GRAPH_SQL}
SELECT CASE WHEN src_words IS NULL OR dst_words IS NULL THEN 'unknown'
            WHEN src_words > dst_words THEN 'greater' WHEN src_words = dst_words THEN 'equal' ELSE 'less' END
         AS comparison, CAST(count(*) AS BIGINT) AS n_edges
FROM trip GROUP BY 1"""

DANGLING_EDGES_SQL = f"""WITH {_GRAPH_SQL}
SELECT line_no, src, dst,
       CASE WHEN src_words IS NULL AND dst_words IS NULL THEN 'both' WHEN src_words IS NULL THEN 'src' ELSE 'dst' END
         AS missing
FROM trip WHERE src_words IS NULL OR dst_words IS NULL"""

DUPLICATE_VERTEX_IDS_SQL = f"""WITH {_GRAPH_SQL}
SELECT id, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT words) AS BIGINT) AS n_distinct_lists,
       max(words) AS kept_words, list_sort(list(line_no)) AS line_nos
FROM vv GROUP BY id HAVING count(*) >= 2"""

GRAPH_EDGE_STATS_SQL = f"""WITH {_GRAPH_SQL},
pairs AS (SELECT DISTINCT src, dst FROM ev)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM allv) AS n_vertices,
       (SELECT CAST(count(*) AS BIGINT) FROM ev) AS n_edges,
       (SELECT CAST(count(*) AS BIGINT) FROM pairs) AS n_distinct_pairs,
       (SELECT CAST(count(*) AS BIGINT) FROM ev WHERE src = dst) AS n_self_loops,
       (SELECT CAST(count(*) AS BIGINT) FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src
        WHERE a.src < a.dst) AS n_reciprocal_pairs,
       (SELECT CAST(count(*) AS BIGINT) FROM allv WHERE out_degree = 0) AS n_no_out,
       (SELECT CAST(count(*) AS BIGINT) FROM allv WHERE in_degree = 0) AS n_no_in,
       (SELECT CAST(count(*) AS BIGINT) FROM allv WHERE in_degree = 0 AND out_degree = 0) AS n_isolated,
       (SELECT CAST(count(*) AS BIGINT) FROM allv WHERE words IS NULL) AS n_missing"""

DEGREE_DISTRIBUTION_SQL = f"""WITH {_GRAPH_SQL}
SELECT 'out' AS direction, CAST(out_degree AS BIGINT) AS degree, CAST(count(*) AS BIGINT) AS n_vertices
FROM allv GROUP BY out_degree
UNION ALL
SELECT 'in', CAST(in_degree AS BIGINT), CAST(count(*) AS BIGINT) FROM allv GROUP BY in_degree"""

TOP_DEGREE_VERTICES_SQL = f"""WITH {_GRAPH_SQL},
o AS (SELECT 'out' AS direction, row_number() OVER (ORDER BY out_degree DESC, n_words DESC NULLS LAST, id) AS rank,
             id, out_degree AS degree, n_words FROM allv),
i AS (SELECT 'in' AS direction, row_number() OVER (ORDER BY in_degree DESC, n_words DESC NULLS LAST, id) AS rank,
             id, in_degree AS degree, n_words FROM allv)
SELECT direction, CAST(rank AS BIGINT) rank, id, CAST(degree AS BIGINT) degree, n_words
FROM (SELECT * FROM o UNION ALL SELECT * FROM i) WHERE rank <= 10"""

TOP_OUT_DEGREE_VERTEX_SQL = f"""WITH {_GRAPH_SQL}
SELECT id, CAST(out_degree AS BIGINT) AS out_degree, n_words FROM allv
ORDER BY out_degree DESC, n_words DESC NULLS LAST, id LIMIT 1"""

IN_NEIGHBOR_WORD_AVERAGE_SQL = f"""WITH {_GRAPH_SQL}
SELECT dst AS id, avg(src_words) AS avg_words, CAST(count(*) AS BIGINT) AS n_edges
FROM trip WHERE src_words IS NOT NULL GROUP BY dst"""


def _pagerank_ctes(edges_cte: str, vertices_sql: str, iterations: int) -> str:
    """PageRank unrolled into one CTE per step; the last is ``ranks``, joined with ``vx``."""
    ctes = [edges_cte,
            "od AS (SELECT src, count(*) AS out_degree FROM ev GROUP BY src)",
            f"vx AS (SELECT v.id, coalesce(od.out_degree, 0) AS out_degree FROM ({vertices_sql}) v "
            f"LEFT JOIN od ON v.id = od.src)",
            "r0 AS (SELECT id, 1.0::DOUBLE AS rank FROM vx)"]
    for s in range(1, iterations + 1):
        ctes.append(
            f"r{s} AS (SELECT vx.id, 0.15e0 + 0.85e0 * coalesce(m.incoming, 0.0e0) AS rank FROM vx LEFT JOIN "
            f"(SELECT e.dst, sum(r.rank / od.out_degree) AS incoming FROM ev e JOIN r{s - 1} r ON e.src = r.id "
            f"JOIN od ON e.src = od.src GROUP BY e.dst) m ON vx.id = m.dst)")
    ctes.append(f"ranks AS (SELECT r.id, r.rank, vx.out_degree FROM r{max(iterations, 0)} r JOIN vx ON r.id = vx.id)")
    return ",\n".join(ctes)


def _pagerank_sql(edges_cte: str, vertices_sql: str, iterations: int, out_cols: str) -> str:
    return f"WITH {_pagerank_ctes(edges_cte, vertices_sql, iterations)}\nSELECT {out_cols} FROM ranks"


_EDGE_LIST_CTE = """ef AS (SELECT line_no, regexp_split_to_array(regexp_replace(value, '[ \\t\\n\\x0B\\f\\r]+$', ''),
                                                  '[ \\t\\n\\x0B\\f\\r]+') AS f
       FROM edge_lines WHERE value <> '' AND NOT starts_with(value, '#')),
ev AS (SELECT line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst FROM ef
       WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)"""


def pagerank_edge_list_sql(iterations: int = 10) -> str:
    """PageRank on the plain edge list in SQL, for tests."""
    return _pagerank_sql(_EDGE_LIST_CTE, "SELECT src AS id FROM ev UNION SELECT dst FROM ev", iterations,
                         "id, rank, CAST(out_degree AS BIGINT) AS out_degree")


def pagerank_edge_list_resume_check_sql(iterations: int = 10, stop: int = 5) -> str:
    """Ranks after ``stop`` and after all steps in SQL, for tests."""
    ctes = _pagerank_ctes(_EDGE_LIST_CTE, "SELECT src AS id FROM ev UNION SELECT dst FROM ev", iterations)
    return f"WITH {ctes} SELECT r.id, s.rank AS saved_rank, r.rank FROM ranks r JOIN r{stop} s ON r.id = s.id"


TRIANGLE_COUNTS_SQL = f"""WITH {_EDGE_LIST_CTE},
pairs AS (SELECT DISTINCT src AS a, dst AS b FROM ev WHERE src <> dst UNION SELECT DISTINCT dst, src FROM ev WHERE src <> dst),
ids AS (SELECT src AS id FROM ev UNION SELECT dst FROM ev),
n AS (SELECT a AS id, count(*) AS n FROM pairs GROUP BY a),
t AS (SELECT x.a AS id, count(*) // 2 AS n FROM pairs x JOIN pairs y ON x.b = y.a JOIN pairs z ON y.b = z.a AND z.b = x.a GROUP BY x.a)
SELECT ids.id, CAST(coalesce(n.n, 0) AS BIGINT) AS n_neighbors, CAST(coalesce(t.n, 0) AS BIGINT) AS n_triangles
FROM ids LEFT JOIN n ON ids.id = n.id LEFT JOIN t ON ids.id = t.id"""


def pagerank_word_graph_sql(iterations: int = 10) -> str:
    """PageRank on the word graph in SQL, for tests."""
    prefix = _GRAPH_SQL.strip()
    return _pagerank_sql(prefix, "SELECT id FROM allv", iterations,
                         "id, rank, CAST(out_degree AS BIGINT) AS out_degree")


def _graph_parts(spark: SparkSession, folder: str):
    pv = parse_vertex_lines(vertex_lines(spark, folder))
    pe = parse_edge_lines(edge_lines(spark, folder))
    return pv, pe


def _edge_list(spark: SparkSession, folder: str) -> DataFrame:
    return parse_edge_lines(edge_lines(spark, folder), whitespace=True, skip_comments=True)


def load_word_graph(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse both files into typed tables and return the vertex table.

    Writes ``<out>/edges`` (one row per valid edge line, attribute 1), ``<out>/vertices`` and
    ``<out>/rejects`` (invalid lines with file, line number, text and reason). Returns
    ``(id, words, n_words, n_lines, out_degree, in_degree)``, read back from the written table.
    """
    out = out_dir or job_dir(spark, "word-graph")
    pv, pe = _graph_parts(spark, folder)
    valid_edges(pe).write.mode("overwrite").parquet(f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    attrs = vertex_attributes(pv)
    table = (attrs.join(degrees(edges), "id", "full")
             .select("id", "words", "n_words",
                     F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                     F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                     F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")))
    table.write.mode("overwrite").parquet(f"{out}/vertices")
    write_line_rejects(pv, pe, f"{out}/rejects")
    return spark.read.parquet(f"{out}/vertices")


def graph_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex and edge lines the readers cannot parse: ``(source, line_no, value, reason)``."""
    pv, pe = _graph_parts(spark, folder)
    rv = pv.where(F.col("reason").isNotNull()).select(F.lit("vertex").alias("source"), "line_no", "value", "reason")
    re_ = pe.where(F.col("reason").isNotNull()).select(F.lit("edge").alias("source"), "line_no", "value", "reason")
    return rv.unionByName(re_)


def _word_graph_triplets(spark: SparkSession, folder: str) -> DataFrame:
    pv, pe = _graph_parts(spark, folder)
    return triplets(valid_edges(pe), word_counts(vertex_attributes(pv)))


def edge_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid edge with both endpoints' word counts (null for an endpoint without a line)."""
    return _word_graph_triplets(spark, folder)


def larger_source_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges whose source has strictly more words than the destination."""
    return _word_graph_triplets(spark, folder).where(F.col("src_words") > F.col("dst_words"))


def larger_source_edge_count(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Number of edges whose source has strictly more words than the destination.

    Invalid vertex and edge lines are quarantined under ``<out>/rejects``.
    """
    out = out_dir or job_dir(spark, "larger-source-edges")
    pv, pe = _graph_parts(spark, folder)
    write_line_rejects(pv, pe, f"{out}/rejects")
    trips = triplets(valid_edges(pe), word_counts(vertex_attributes(pv)))
    return trips.where(F.col("src_words") > F.col("dst_words")).agg(F.count("*").alias("n_edges"))


def edge_word_count_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Edges split by whether the source has more, equal or fewer words, or an unknown endpoint."""
    trips = _word_graph_triplets(spark, folder)
    comparison = (F.when(F.col("src_words").isNull() | F.col("dst_words").isNull(), "unknown")
                  .when(F.col("src_words") > F.col("dst_words"), "greater")
                  .when(F.col("src_words") == F.col("dst_words"), "equal")
                  .otherwise("less"))
    return trips.groupBy(comparison.alias("comparison")).agg(F.count("*").alias("n_edges"))


def dangling_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Valid edges with an endpoint that has no vertex line, and which endpoint."""
    trips = _word_graph_triplets(spark, folder)
    missing = (F.when(F.col("src_words").isNull() & F.col("dst_words").isNull(), "both")
               .when(F.col("src_words").isNull(), "src").otherwise("dst"))
    return (trips.where(F.col("src_words").isNull() | F.col("dst_words").isNull())
            .select("line_no", "src", "dst", missing.alias("missing")))


def duplicate_vertex_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on two or more valid vertex lines, with the word list that is kept."""
    pv = parse_vertex_lines(vertex_lines(spark, folder)).where(F.col("reason").isNull())
    return (pv.groupBy("id")
            .agg(F.count("*").alias("n_lines"), F.count_distinct("words").alias("n_distinct_lists"),
                 F.max("words").alias("kept_words"), F.array_sort(F.collect_list("line_no")).alias("line_nos"))
            .where(F.col("n_lines") >= 2))


def graph_edge_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One-row structural summary of the word graph.

    Three aggregations (vertices, edges, unordered endpoint pairs) each give one row with the
    other columns null; a final sum over their union merges them, with no join.
    """
    pv, pe = _graph_parts(spark, folder)
    edges = valid_edges(pe)
    table = vertex_table_parsed(pv, pe)
    cols = ["n_vertices", "n_edges", "n_distinct_pairs", "n_self_loops", "n_reciprocal_pairs",
            "n_no_out", "n_no_in", "n_isolated", "n_missing"]

    def row(**values):
        return [values.get(c, F.lit(None).cast("bigint")).alias(c) for c in cols]

    v = table.agg(*row(n_vertices=F.count("*"),
                       n_no_out=F.count_if(F.col("out_degree") == 0),
                       n_no_in=F.count_if(F.col("in_degree") == 0),
                       n_isolated=F.count_if((F.col("out_degree") == 0) & (F.col("in_degree") == 0)),
                       n_missing=F.count_if(F.col("words").isNull())))
    e = edges.agg(*row(n_edges=F.count("*"), n_self_loops=F.count_if(F.col("src") == F.col("dst"))))
    # bit 1: an edge low -> high, bit 2: high -> low, bit 4: a self-loop
    bit = (F.when(F.col("src") < F.col("dst"), 1).when(F.col("src") > F.col("dst"), 2).otherwise(4))
    pairs = (edges.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .agg(F.bit_or(bit).alias("bits")))
    n_dirs = (F.col("bits").bitwiseAND(1) > 0).cast("int") + (F.col("bits").bitwiseAND(2) > 0).cast("int") \
        + (F.col("bits").bitwiseAND(4) > 0).cast("int")
    p = pairs.agg(*row(n_distinct_pairs=F.sum(n_dirs), n_reciprocal_pairs=F.count_if(F.col("bits").bitwiseAND(3) == 3)))
    return v.unionByName(e).unionByName(p).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of vertices per (direction, degree), zero degrees included."""
    table = vertex_table(vertex_lines(spark, folder), edge_lines(spark, folder))
    both = table.select(F.inline(F.array(
        F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
        F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")))))
    return both.groupBy("direction", "degree").agg(F.count("*").alias("n_vertices"))


def _top_order(degree_col: str):
    return [F.col(degree_col).desc(), F.col("n_words").desc_nulls_last(), F.col("id").asc()]


def top_degree_vertices(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` vertices with most outgoing and the ``k`` with most incoming edges."""
    table = vertex_table(vertex_lines(spark, folder), edge_lines(spark, folder))
    parts = []
    for direction, degree_col in (("out", "out_degree"), ("in", "in_degree")):
        top = table.orderBy(*_top_order(degree_col)).limit(k)
        ranked = small_rank(top, _top_order(degree_col))
        parts.append(ranked.select(F.lit(direction).alias("direction"), "rank", "id",
                                   F.col(degree_col).alias("degree"), "n_words"))
    return parts[0].unionByName(parts[1])


def top_out_degree_vertex(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The vertex with the most outgoing edges; ties by word count (null lowest), then smallest id.

    Invalid lines are quarantined under ``<out>/rejects``.
    """
    out = out_dir or job_dir(spark, "top-out-degree")
    pv, pe = _graph_parts(spark, folder)
    write_line_rejects(pv, pe, f"{out}/rejects")
    table = vertex_table_parsed(pv, pe)
    return table.orderBy(*_top_order("out_degree")).limit(1).select("id", "out_degree", "n_words")


def in_neighbor_word_average(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Mean source word count over each vertex's incoming edges whose source has a vertex line.

    Writes ``<out>/report`` ('Vertex <id> has an average of <x> words in its neighborhood') and
    quarantines invalid lines under ``<out>/rejects``.
    """
    out = out_dir or job_dir(spark, "in-neighbor-average")
    pv, pe = _graph_parts(spark, folder)
    write_line_rejects(pv, pe, f"{out}/rejects")
    sources = word_counts(vertex_attributes(pv)).withColumnRenamed("id", "src")
    averages = aggregate_messages(valid_edges(pe), sources, F.col("n_words"),
                                  F.avg("msg").alias("avg_words"), F.count("*").alias("n_edges"))
    write_average_report(averages, f"{out}/report")
    return averages


def pagerank_word_graph(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """PageRank over every vertex of the word graph, isolated vertices included."""
    pv, pe = _graph_parts(spark, folder)
    edges = valid_edges(pe)
    ids = vertex_attributes(pv).select("id").unionByName(endpoint_ids(edges)).distinct()
    return pr.pagerank(ids, edges, iterations)


def pagerank_edge_list(spark: SparkSession, folder: str, iterations: int = 10, out_dir: str | None = None,
                       save_every: int = 5) -> DataFrame:
    """PageRank on the graph given by the edge list alone: ``(id, rank, out_degree)``.

    Ranks are saved under ``<out>/ranks`` every ``save_every`` steps, so rerunning with the same
    ``out_dir`` resumes from the last saved step. Writes ``<out>/report`` lines
    ``(id,(rank,out_degree))`` and quarantines invalid lines under ``<out>/rejects``.
    """
    out = out_dir or job_dir(spark, "pagerank")
    parsed = _edge_list(spark, folder)
    write_line_rejects(None, parsed.where(F.col("reason") != "skipped"), f"{out}/rejects")
    edges = valid_edges(parsed)
    ranks = pr.pagerank(endpoint_ids(edges), edges, iterations, store=StepStore(spark, f"{out}/ranks"),
                        save_every=save_every)
    write_rank_report(ranks, f"{out}/report")
    return ranks


def pagerank_convergence(spark: SparkSession, folder: str, iterations: int = 30) -> DataFrame:
    """Per step on the edge list: total rank, L1 and largest change, vertex count."""
    edges = valid_edges(_edge_list(spark, folder))
    return pr.convergence(endpoint_ids(edges), edges, iterations)


def pagerank_edge_list_resume_check(spark: SparkSession, folder: str, iterations: int = 10, stop: int = 5,
                                    out_dir: str | None = None) -> DataFrame:
    """Ranks of a run that ended after step ``stop`` and of the run that resumed it: ``(id, saved_rank, rank)``.

    The state between the runs is the table of ranks under ``<out>/ranks``, named by its step.
    """
    store = StepStore(spark, f"{out_dir or job_dir(spark, 'pagerank-resumed')}/ranks")
    edges = valid_edges(_edge_list(spark, folder))
    ids = endpoint_ids(edges)
    first = pr.pagerank(ids, edges, stop, store=store, save_every=max(stop, 1))
    saved = store.load(stop) if stop > 0 else store.save(first.select("id", "rank"), 0)
    resumed = pr.pagerank(ids, edges, iterations, store=store, save_every=max(iterations, 1))
    return saved.select("id", F.col("rank").alias("saved_rank")).join(resumed.select("id", "rank"), "id")


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every vertex of the edge list and the triangles through it: ``(id, n_neighbors, n_triangles)``."""
    edges = valid_edges(_edge_list(spark, folder))
    return triangles.triangle_counts(endpoint_ids(edges), edges)


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """The connected part of the word graph that every vertex belongs to, and its size."""
    pv, pe = _graph_parts(spark, folder)
    edges = valid_edges(pe)
    ids = vertex_attributes(pv).select("id").unionByName(endpoint_ids(edges)).distinct()
    return components(ids, edges)


def link_graph_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Where every vertex of the edge list stands: in the mutually linked core, before it, behind it or apart.

    Rank collects downstream of the core and drains from what lies upstream. Returns ``(id, group_id, group_size, zone)``.
    """
    edges = valid_edges(parse_edge_lines(edge_lines(spark, folder), whitespace=True, skip_comments=True))
    return link_zones(edges)


def word_graph_report(spark: SparkSession, vertex_path: str, edge_path: str, iterations: int = 10,
                      out_dir: str | None = None) -> DataFrame:
    """All word-graph results from a vertex and an edge file: ``(id, n_words, out_degree, avg_words, rank)``.

    Either path may be a file or a folder of files. Word counts, degrees and the mean word count of a
    vertex's in-neighbours come from lines split at single spaces; ranks come from the same edge file read as a
    plain edge list. An id that only one reading finds has nulls for the other. Writes the report as text
    under ``<out>/report`` and quarantines lines that can't be parsed under ``<out>/rejects``.
    """
    out = out_dir or job_dir(spark, "word-graph-report")
    parsed_vertices = parse_vertex_lines(graph_lines(spark, vertex_path))
    lines = graph_lines(spark, edge_path)
    parsed_edges = parse_edge_lines(lines)
    write_line_rejects(parsed_vertices, parsed_edges, f"{out}/rejects")
    vertices = vertex_table_parsed(parsed_vertices, parsed_edges).select("id", "n_words", "out_degree")
    sources = vertices.where(F.col("n_words").isNotNull()).select(F.col("id").alias("src"), "n_words")
    averages = aggregate_messages(valid_edges(parsed_edges), sources, F.col("n_words"), F.avg("msg").alias("avg_words"))
    listed = valid_edges(parse_edge_lines(lines, whitespace=True, skip_comments=True))
    ranks = pr.pagerank(endpoint_ids(listed), listed, iterations).select("id", "rank")
    report = vertices.join(averages, "id", "left").join(ranks, "id", "full")
    report = materialize(report.select("id", "n_words", "out_degree", "avg_words", "rank"), "word-graph-report")
    write_vertex_report(report, f"{out}/report")
    return report


def top_pagerank_vertices(spark: SparkSession, folder: str, iterations: int = 10, k: int = 20) -> DataFrame:
    """The ``k`` highest-ranked vertices of the edge list, with their in-degree.

    Ranks are compared by ``round(ln(rank), 9)``, i.e. to a relative 1e-9, so float noise does not
    reorder equal ranks; ties go to the smaller id.
    """
    edges = valid_edges(_edge_list(spark, folder))
    ranks = pr.pagerank(endpoint_ids(edges), edges, iterations)
    in_deg = edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))
    key = F.round(F.log("rank"), 9)
    order = [key.desc(), F.col("id").asc()]
    top = ranks.orderBy(*order).limit(k)
    ranked = small_rank(top, order, rank_col="rank_position")
    return (ranked.join(in_deg, "id", "left")
            .select("rank_position", "id", "rank", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")))


def top_pagerank_vertices_sql(iterations: int = 10, k: int = 20) -> str:
    """Top PageRank vertices in SQL, for tests."""
    ctes = _pagerank_ctes(_EDGE_LIST_CTE, "SELECT src AS id FROM ev UNION SELECT dst FROM ev", iterations)
    return f"""WITH {ctes},
ind AS (SELECT dst AS id, count(*) AS in_degree FROM ev GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY round(ln(r.rank), 9) DESC, r.id) AS BIGINT) AS rank_position,
       r.id, r.rank, CAST(coalesce(ind.in_degree, 0) AS BIGINT) AS in_degree
FROM ranks r LEFT JOIN ind ON r.id = ind.id
ORDER BY rank_position LIMIT {k}"""
