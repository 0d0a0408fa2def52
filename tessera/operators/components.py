"""Connected components by alternating large-star and small-star steps.

Each step replaces edges by edges to the smallest neighbour and keeps what is connected connected.
Only minima per node are aggregated, never neighbour lists, so a hub is summed on the map side. As soon as
the links fit the bound of one task, that task joins them at once, which spares small graphs the steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint, materialize, ship_package


def _to_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link every neighbour of ``u`` to the smallest of ``u`` and its neighbours.

    The large star moves the neighbours above ``u``, the small star those below it and ``u`` itself.
    """
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    joined = links.join(least, "u").withColumn("least", F.least("u", "least"))
    if only_smaller:
        moved = joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
    else:
        moved = joined.filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.filter("u <> v").distinct()


def smallest_linked(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links ``u - v`` and for each the smallest node it is connected to."""
    nodes, place = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = place[:len(u)], place[len(u):]
    label = np.arange(len(nodes))
    while (apart := label[a] != label[b]).any():
        a, b = a[apart], b[apart]
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        while (label[label] != label).any():
            label = label[label]
    return nodes, nodes[label]


def _join_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
    if parts:
        found = smallest_linked(*(np.concatenate(column) for column in zip(*parts)))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], names=["node", "component"])


def component_labels(edges: DataFrame, a: str, b: str, one_task: int = 1_000_000) -> DataFrame:
    """``node, component`` for every node of an undirected edge; the label is the smallest node.

    Nodes are 64-bit integers. Self-loops and repeated edges are allowed; nodes with no other neighbour are left
    out. The number of passes grows with the logarithm of the longest path. Up to ``one_task`` links are joined in one task.
    """
    ship_package(edges.sparkSession)
    links = checkpoint(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] <= one_task:
            return checkpoint(links.coalesce(1).mapInArrow(_join_at_once, "node bigint, component bigint"))
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = checkpoint(_to_smallest(_to_smallest(both, only_smaller=False), only_smaller=True))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def components(ids: DataFrame, edges: DataFrame, one_task: int = 1_000_000) -> DataFrame:
    """``(id, component, n_vertices)`` for every id: the smallest id it is linked to, and how many are."""
    linked = component_labels(edges, "src", "dst", one_task)
    labels = materialize(ids.join(linked.withColumnRenamed("node", "id"), "id", "left")
                         .select("id", F.coalesce("component", "id").alias("component")), "components")
    return with_sizes(labels)


def with_sizes(labels: DataFrame) -> DataFrame:
    """Add ``n_vertices``, how many ids share the ``component``, to a saved table of ``(id, component)``.

    The few components that hold a thousandth of all ids or more get their size from a broadcast table, so that
    a giant one isn't joined in one task.
    """
    sizes = materialize(labels.groupBy("component").agg(F.count("*").alias("n_vertices")), "component-sizes")
    total = sizes.agg(F.sum("n_vertices")).first()[0] or 0
    large = F.col("n_vertices") * 1000 >= total
    giants = labels.join(F.broadcast(sizes.where(large)), "component")
    others = labels.join(F.broadcast(sizes.where(large).select("component")), "component", "left_anti")
    return giants.unionByName(others.join(sizes.where(~large).hint("merge"), "component")).select("id", "component", "n_vertices")
