"""Mutually linked groups of a directed graph, and which of its vertices lead to the largest one or away from it.

Every vertex learns the smallest id that reaches it and the smallest id it reaches. Where both are the same, it is
in that id's group. Two vertices of one group always learn the same pair, so links between different pairs are
dropped before the next pass. As soon as the links left fit the bound of one task, that task ends the search.
Tables with a row per vertex are merged with the links, never broadcast: every pass would send one through the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import with_sizes
from tessera.operators.graph import endpoint_ids
from tessera.session import materialize, ship_package

Links = dict[int, list[int]]


def _both_ways(batches: Iterator[pa.RecordBatch]) -> tuple[Links, Links]:
    """The links of one task by source and by destination."""
    onward, back = defaultdict(list), defaultdict(list)
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            onward[a].append(b)
            back[b].append(a)
    return onward, back


def _visit(start: int, links: Links, seen: set[int]) -> Iterator[int]:
    """All vertices reached from ``start`` that aren't in ``seen``, each after those first reached through it."""
    seen.add(start)
    path = [(start, iter(links.get(start, ())))]
    while path:
        vertex, ahead = path[-1]
        fresh = next((v for v in ahead if v not in seen), None)
        if fresh is None:
            path.pop()
            yield vertex
        else:
            seen.add(fresh)
            path.append((fresh, iter(links.get(fresh, ()))))


def _groups_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two visits find the groups: what is left last going onward begins a group, which going back collects."""
    onward, back = _both_ways(batches)
    seen: set[int] = set()
    left = [v for start in list(onward) if start not in seen for v in _visit(start, onward, seen)]
    seen = set()
    nodes, labels = [], []
    for start in reversed(left):
        if start not in seen:
            group = list(_visit(start, back, seen))
            nodes += group
            labels += [min(group)] * len(group)
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(labels, pa.int64())], names=["node", "component"])


def _least_linked(links: DataFrame) -> DataFrame:
    """``id, before, after``: the smallest id that reaches each vertex of ``links``, and the smallest that it reaches."""
    state = materialize(endpoint_ids(links).select("id", F.col("id").alias("before"), F.col("id").alias("after")), "least")
    sums = None
    while True:
        now = state.agg(*[F.sum(F.col(c).cast("decimal(38,0)")) for c in ("before", "after")]).first()
        if now == sums:  # ids only ever get smaller
            return state
        sums = now
        known = state.hint("merge")
        onward = links.join(known, links.src == known.id).select(F.col("dst").alias("id"), "before", F.lit(None).cast("bigint").alias("after"))
        back = links.join(known, links.dst == known.id).select(F.col("src").alias("id"), F.lit(None).cast("bigint").alias("before"), "after")
        state = materialize(state.unionByName(onward).unionByName(back).groupBy("id")
                            .agg(F.min("before").alias("before"), F.min("after").alias("after")), "least")


def mutual_groups(edges: DataFrame, one_task: int = 1_000_000) -> DataFrame:
    """``node, component``: the smallest id that each vertex both reaches and is reached from.

    Vertices that have no such partner may be left out. Self-loops and repeated edges are allowed.
    """
    ship_package(edges.sparkSession)
    links = materialize(edges.where("src <> dst").select("src", "dst").distinct(), "links")
    found = []
    while links.count() > one_task:
        least = _least_linked(links)
        found.append(least.where("before = after").select(F.col("id").alias("node"), F.col("before").alias("component")))
        open_ends = least.where("before <> after").hint("merge")
        links = materialize(links.join(open_ends.toDF("src", "before", "after"), "src")
                            .join(open_ends.toDF("dst", "before", "after"), ["dst", "before", "after"]).select("src", "dst"), "links")
    found.append(links.coalesce(1).mapInArrow(_groups_at_once, "node bigint, component bigint"))
    return materialize(reduce(DataFrame.unionByName, found), "groups")


def _reached_at_once(start: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for zone, links in zip(("downstream", "upstream"), _both_ways(batches)):
            nodes = list(_visit(start, links, set()))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([zone] * len(nodes))], names=["component", "zone"])
    return run


def _reached(links: DataFrame, start: int, one_task: int) -> DataFrame:
    """``component, zone``: what ``start`` reaches (downstream) and what reaches it (upstream), itself included."""
    if links.count() <= one_task:
        return links.coalesce(1).mapInArrow(_reached_at_once(start), "component bigint, zone string")
    ways = links.select("src", "dst", F.lit("downstream").alias("zone")).unionByName(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit("upstream").alias("zone")))
    spark = links.sparkSession
    newest = spark.createDataFrame([(start, "downstream"), (start, "upstream")], "component bigint, zone string")
    levels = [newest]
    while not newest.isEmpty():
        ahead = ways.join(newest.withColumnRenamed("component", "src").hint("merge"), ["src", "zone"]).select(F.col("dst").alias("component"), "zone").distinct()
        known = reduce(DataFrame.unionByName, levels)
        newest = materialize(ahead.join(known.hint("merge"), ["component", "zone"], "left_anti"), "reached")
        levels = [materialize(known.unionByName(newest), "known")]
    return levels[0]


def link_zones(edges: DataFrame, one_task: int = 1_000_000) -> DataFrame:
    """``id, group_id, group_size, zone`` of every endpoint of ``edges``.

    A group holds the vertices that reach each other and is named by its smallest id. The core is the largest
    group, on a tie the one with the smallest id. ``zone`` is ``core``, ``upstream`` (reaches the core),
    ``downstream`` (reached from it) or ``other``. Without edges there are no rows.
    """
    edges = materialize(edges.select("src", "dst").distinct(), "edges")
    groups = mutual_groups(edges, one_task)
    labels = materialize(endpoint_ids(edges).join(groups.withColumnRenamed("node", "id").hint("merge"), "id", "left")
                         .select("id", F.coalesce("component", "id").alias("component")), "labels")
    sized = materialize(with_sizes(labels), "sized-groups")
    largest = sized.orderBy(F.col("n_vertices").desc(), "component").first()
    core = largest.component if largest else 0
    between = (edges.where("src <> dst")
               .join(labels.toDF("src", "a").hint("merge"), "src").join(labels.toDF("dst", "b").hint("merge"), "dst")
               .where("a <> b").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    zones = _reached(materialize(between, "group-links"), core, one_task).where(F.col("component") != core)
    inside = sized.where(F.col("component") == core).withColumn("zone", F.lit("core"))
    outside = sized.where(F.col("component") != core).join(zones.hint("merge"), "component", "left").fillna("other", ["zone"])
    return inside.unionByName(outside).select("id", F.col("component").alias("group_id"), F.col("n_vertices").alias("group_size"), "zone")
