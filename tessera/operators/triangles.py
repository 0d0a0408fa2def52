"""Triangles of an undirected graph, found by closing wedges.

Every edge points from its end with fewer neighbours to the one with more, ties by id. A triangle then has
one corner with two outgoing edges, and only those pairs are tried. No vertex of a graph with ``m`` edges
has more than about ``sqrt(2 * m)`` of them, so a hub never pairs up its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import discard, materialize, materialize_at


def neighbour_pairs(edges: DataFrame) -> DataFrame:
    """``(a, b)`` with ``a < b`` for all pairs of different vertices that an edge joins, each once."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())


def triangle_counts(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, n_neighbors, n_triangles)`` for every id in ``ids``; direction, repeats and self-loops don't matter."""
    pairs, pairs_path = materialize_at(neighbour_pairs(edges), "neighbour-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    degree = materialize(ends.groupBy("id").agg(F.count("*").alias("n_neighbors")), "neighbour-counts")
    ends_of = [degree.select(F.col("id").alias(c), F.struct("n_neighbors", "id").alias(f"{c}_place")) for c in "ab"]
    placed = pairs.join(ends_of[0], "a").join(ends_of[1], "b")
    upward = materialize(placed.select(F.least("a_place", "b_place").alias("low"), F.greatest("a_place", "b_place").alias("high"))
                         .select(F.col("low.id").alias("low"), "high"), "upward-edges")
    discard(edges.sparkSession, pairs_path)
    first = upward.select("low", F.col("high").alias("second"))
    wedges = first.join(upward.select("low", F.col("high").alias("third")), "low").where(F.col("second") < F.col("third"))
    closing = upward.select(F.col("low").alias("_second"), F.col("high.id").alias("_third"))
    closed = wedges.join(closing, (F.col("second.id") == F.col("_second")) & (F.col("third.id") == F.col("_third")))
    corners = closed.select(F.explode(F.array("low", "_second", "_third")).alias("id"))
    found = corners.groupBy("id").agg(F.count("*").alias("n_triangles"))
    return (ids.join(degree, "id", "left").join(found, "id", "left")
            .select("id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_neighbors", "n_triangles"))))
