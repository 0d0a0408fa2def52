"""Graph files in and out: line readers, reject quarantine and report sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.text import read_lines


def graph_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, value)``: the lines of a vertex or edge file, or of a folder of them, for the line parsers.

    ``line_no`` tells lines apart; it isn't consecutive.
    """
    return read_lines(spark, path).select(F.col("line").alias("line_no"), "value")


def write_line_rejects(parsed_vertices: DataFrame | None, parsed_edges: DataFrame | None, path: str) -> None:
    """Quarantine invalid lines as Parquet: ``(file, line_no, value, reason)``."""
    parts = []
    if parsed_vertices is not None:
        parts.append(parsed_vertices.where(F.col("reason").isNotNull())
                     .select(F.lit("vertex").alias("file"), "line_no", "value", "reason"))
    if parsed_edges is not None:
        parts.append(parsed_edges.where(F.col("reason").isNotNull())
                     .select(F.lit("edge").alias("file"), "line_no", "value", "reason"))
    rejects = parts[0]
    for p in parts[1:]:
        rejects = rejects.unionByName(p)
    rejects.write.mode("overwrite").parquet(path)


def write_rank_report(ranks: DataFrame, path: str) -> None:
    """One line per vertex: ``(id,(rank,out_degree))``."""
    line = F.concat(F.lit("("), F.col("id").cast("string"), F.lit(",("), F.col("rank").cast("string"),
                    F.lit(","), F.col("out_degree").cast("string"), F.lit("))"))
    ranks.select(line.alias("value")).write.mode("overwrite").text(path)


def write_average_report(averages: DataFrame, path: str) -> None:
    """One line per vertex: ``Vertex <id> has an average of <x> words in its neighborhood``."""
    line = F.concat(F.lit("Vertex "), F.col("id").cast("string"), F.lit(" has an average of "),
                    F.col("avg_words").cast("string"), F.lit(" words in its neighborhood"))
    averages.select(line.alias("value")).write.mode("overwrite").text(path)


def write_vertex_report(report: DataFrame, path: str) -> None:
    """One line per vertex: its columns in order, separated by tabs, unknown ones empty."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in report.columns]
    report.select(F.concat_ws("\t", *fields).alias("value")).write.mode("overwrite").text(path)
