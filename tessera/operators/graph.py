"""Property graphs as two DataFrames: parsing the line files, degrees, triplets and messages.

``vertices(id, words, n_words, n_lines)`` has one row per id: every id of a valid vertex line and
every endpoint of a valid edge line (endpoints without a vertex line have null words).
``edges(line_no, src, dst, attr)`` has one row per valid edge line; parallel edges and
self-loops are kept. Word lists are reduced to their length before any join with edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.graph import (is_long, parse_long, single_space_fields, whitespace_fields,
                                     word_list)


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame


def parse_vertex_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, value, id, words, reason)``; ``reason`` is null for a valid line.

    A line splits at single spaces (trailing empty fields dropped); field 1 is the id, field 2
    the word list, later fields are ignored. Fewer than two fields gives reason ``'fields'``, a
    non-integer id ``'number'``.
    """
    fields = single_space_fields(F.col("value"))
    parsed = lines.select("line_no", "value", fields.alias("_f"))
    reason = (F.when(F.size("_f") < 2, F.lit("fields"))
              .when(~is_long(F.col("_f")[0]), F.lit("number")))
    return parsed.select(
        "line_no", "value",
        F.when(reason.isNull(), parse_long(F.col("_f")[0])).alias("id"),
        F.when(reason.isNull(), word_list(F.col("_f")[1])).alias("words"),
        reason.alias("reason"))


def parse_edge_lines(lines: DataFrame, whitespace: bool = False, skip_comments: bool = False) -> DataFrame:
    """``(line_no, value, src, dst, reason)``; ``reason`` is null for a valid line.

    The word-graph edge file splits at single spaces. The plain edge-list format
    (``whitespace=True, skip_comments=True``) splits at runs of whitespace and skips empty lines
    and lines starting with ``#`` (reason ``'skipped'``).
    """
    fields = whitespace_fields(F.col("value")) if whitespace else single_space_fields(F.col("value"))
    parsed = lines.select("line_no", "value", fields.alias("_f"))
    reason = F.when(F.size("_f") < 2, F.lit("fields")).when(
        ~is_long(F.col("_f")[0]) | ~is_long(F.col("_f")[1]), F.lit("number"))
    if skip_comments:
        reason = F.when((F.col("value") == "") | F.col("value").startswith("#"), F.lit("skipped")).otherwise(reason)
    return parsed.select(
        "line_no", "value",
        F.when(reason.isNull(), parse_long(F.col("_f")[0])).alias("src"),
        F.when(reason.isNull(), parse_long(F.col("_f")[1])).alias("dst"),
        reason.alias("reason"))


def valid_edges(parsed_edges: DataFrame) -> DataFrame:
    """``(line_no, src, dst, attr)`` for the valid lines; the attribute is always 1."""
    return (parsed_edges.where(F.col("reason").isNull())
            .select("line_no", "src", "dst", F.lit(1).alias("attr")))


def vertex_attributes(parsed_vertices: DataFrame) -> DataFrame:
    """Merge repeated ids: ``(id, words, n_words, n_lines)``, keeping the greatest word list.

    Arrays order element-wise by code point with a prefix ranking lower, so ``max`` picks the
    lexicographically greatest list.
    """
    return (parsed_vertices.where(F.col("reason").isNull())
            .groupBy("id")
            .agg(F.max("words").alias("words"), F.count("*").alias("n_lines"))
            .withColumn("n_words", F.size("words").cast("bigint")))


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree, in_degree)`` for every endpoint, in one partially aggregated shuffle.

    Each edge emits one row for its source and one for its destination, so hub vertices are
    pre-summed within each map task before anything moves.
    """
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))))
    return ends.groupBy("id").agg(F.sum("o").cast("bigint").alias("out_degree"),
                                  F.sum("i").cast("bigint").alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)`` of the vertices with outgoing edges (others have no row)."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))


def map_vertices(vertices: DataFrame, **columns: Column) -> DataFrame:
    """Derive vertex attributes, e.g. ``map_vertices(v, n_words=F.size("words"))``."""
    return vertices.withColumns(columns)


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids seen as a source or destination."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def build_graph(vertex_lines: DataFrame, edge_lines: DataFrame) -> Graph:
    """Parse both files and build the graph; edge endpoints without a vertex line are added."""
    attrs = vertex_attributes(parse_vertex_lines(vertex_lines))
    edges = valid_edges(parse_edge_lines(edge_lines))
    ids = endpoint_ids(edges)
    vertices = (attrs.join(ids, "id", "full")
                .select("id", "words", "n_words", F.coalesce("n_lines", F.lit(0)).alias("n_lines")))
    return Graph(vertices, edges)


def vertex_table(vertex_lines: DataFrame, edge_lines: DataFrame) -> DataFrame:
    """``(id, words, n_words, n_lines, out_degree, in_degree)`` for every vertex."""
    return vertex_table_parsed(parse_vertex_lines(vertex_lines), parse_edge_lines(edge_lines))


def vertex_table_parsed(parsed_vertices: DataFrame, parsed_edges: DataFrame) -> DataFrame:
    """:func:`vertex_table` from lines already parsed (so a job parses each file once)."""
    attrs = vertex_attributes(parsed_vertices)
    deg = degrees(valid_edges(parsed_edges))
    return (attrs.join(deg, "id", "full")
            .select("id", "words", "n_words",
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")))


def word_counts(vertices: DataFrame) -> DataFrame:
    """``(id, n_words)`` of the vertices that have a vertex line."""
    return vertices.where(F.col("words").isNotNull()).select("id", "n_words")


def triplets(edges: DataFrame, counts: DataFrame) -> DataFrame:
    """Edges with both endpoints' word counts: ``(line_no, src, dst, src_words, dst_words)``.

    Left joins keep every edge; a missing endpoint has a null count.
    """
    src = counts.select(F.col("id").alias("src"), F.col("n_words").alias("src_words"))
    dst = counts.select(F.col("id").alias("dst"), F.col("n_words").alias("dst_words"))
    return (edges.join(src, "src", "left").join(dst, "dst", "left")
            .select("line_no", "src", "dst", "src_words", "dst_words"))


def filter_triplets(trips: DataFrame, predicate: Column) -> DataFrame:
    """Triplets satisfying a predicate over both endpoints (SQL null rules: unknown is dropped)."""
    return trips.where(predicate)


def aggregate_messages(edges: DataFrame, source_attrs: DataFrame, message: Column, *aggs: Column) -> DataFrame:
    """Send ``message`` (over edge and source columns) along every edge and merge per destination.

    ``source_attrs`` is keyed by ``src``; edges whose source has no row send nothing. Returns
    ``(id, *aggs)`` over the received messages; vertices without messages have no row.
    """
    return (edges.join(source_attrs, "src")
            .select(F.col("dst").alias("id"), message.alias("msg"))
            .groupBy("id").agg(*aggs))


def join_vertices(vertices: DataFrame, other: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Keep every vertex, attach ``other``'s columns by id and fill defaults where unmatched."""
    joined = vertices.join(other, "id", "left")
    for name, value in defaults.items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return joined
