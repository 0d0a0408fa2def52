"""Fixed-step, unnormalised PageRank as a loop of one join and one aggregation per step.

Each step sets ``r'(v) = reset + (1 - reset) * sum(r(u) / outdeg(u))`` over edges ``u -> v``,
from the previous step's ranks; a vertex without incoming edges gets ``reset``. Rank held by
vertices without outgoing edges is lost, and nothing is normalised.

Plan: parallel edges are collapsed into ``(src, dst, weight)`` once, and every vertex gets a
self edge that carries its own state (rank, out-degree, optional history) to itself. A step is
then ``edges JOIN ranks ON src`` and ``GROUP BY dst``: the previous ranks appear once in the
plan, so steps chain lazily and the lineage is cut (a written table) every few steps. The
prepared edges are hash-partitioned by ``(src, salt)`` and cached once, so a step shuffles only
the vertex-sized rank table; messages are pre-summed per destination before their shuffle.
A source with more out-edges than about half a partition's share is hot: its edges are spread
over several salts by destination, and its rank row is copied to each salt through a small
broadcast table of hot vertices (at most about four per partition).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.iterative import StepStore
from tessera.session import discard, materialize, materialize_at


def prepare(ids: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``(message_edges, hot)`` for the step loop.

    ``message_edges(src, salt, dst, weight, own)`` holds the weighted graph edges plus one self
    edge per vertex; ``own`` marks the self edges, whose ``weight`` carries the out-degree.
    ``hot(id, n_salt)`` lists the sources whose edges are split over ``n_salt`` salts, or is None
    when no source is hot. A hot source has more than ``n_edges / (2 * partitions)`` out-edges,
    so there are at most ``2 * partitions`` of them: a bounded table, safe to collect and broadcast.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_deg = edges.groupBy("src").agg(F.count("*").alias("out_degree")).persist(StorageLevel.MEMORY_AND_DISK)
    total, largest = out_deg.agg(F.sum("out_degree"), F.max("out_degree")).first()
    per_salt = max(1000, (total or 0) // (2 * parts))
    hot_rows = [] if not largest or largest <= per_salt else [
        (int(r.src), min(parts, -(-int(r.out_degree) // per_salt)))
        for r in out_deg.where(F.col("out_degree") > per_salt).collect()]
    hot = spark.createDataFrame(hot_rows, "id bigint, n_salt int") if hot_rows else None
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("mult"))
    weighted = (pairs.join(out_deg, "src")
                .select("src", "dst", (F.col("mult") / F.col("out_degree")).alias("weight"), F.lit(False).alias("own")))
    selves = (ids.join(out_deg.withColumnRenamed("src", "id"), "id", "left")
              .select(F.col("id").alias("src"), F.col("id").alias("dst"),
                      F.coalesce("out_degree", F.lit(0)).cast("double").alias("weight"), F.lit(True).alias("own")))
    both = weighted.unionByName(selves)
    if hot is None:
        salted = both.withColumn("salt", F.lit(0))
    else:
        salted = (both.join(F.broadcast(hot.withColumnRenamed("id", "src")), "src", "left")
                  .withColumn("salt", F.when(F.col("n_salt").isNull(), F.lit(0))
                              .otherwise(F.pmod(F.xxhash64("dst"), F.col("n_salt"))).cast("int")))
    written = materialize(salted.select("src", "salt", "dst", "weight", "own"), "pagerank-edges")
    out_deg.unpersist()
    return written.repartition(parts, "src", "salt").persist(StorageLevel.MEMORY_AND_DISK), hot


def step(message_edges: DataFrame, ranks: DataFrame, reset: float = 0.15, history: bool = False,
         hot: DataFrame | None = None) -> DataFrame:
    """One step: ``ranks(id, rank[, hist])`` to the next; ``hist`` lists the ranks since the last cut."""
    state = ranks.withColumnRenamed("id", "src")
    if hot is not None:
        copies = F.sequence(F.lit(0), F.coalesce(F.col("n_salt"), F.lit(1)) - 1)
        state = (state.join(F.broadcast(hot.withColumnRenamed("id", "src")), "src", "left")
                 .withColumn("salt", F.explode(copies)).drop("n_salt"))
    else:
        state = state.withColumn("salt", F.lit(0))
    joined = message_edges.join(state, ["src", "salt"])
    own = F.col("own")
    cols = [F.col("dst").alias("id"),
            F.when(~own, F.col("rank") * F.col("weight")).alias("incoming"),
            F.when(own, F.col("weight")).alias("out_degree")]
    if history:
        cols.append(F.when(own, F.col("hist")).alias("hist"))
    aggs = [F.sum("incoming").alias("incoming"), F.max("out_degree").alias("out_degree")]
    if history:
        aggs.append(F.max("hist").alias("hist"))
    summed = joined.select(*cols).groupBy("id").agg(*aggs)
    rank = (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("incoming", F.lit(0.0))).alias("rank")
    out = [F.col("id"), rank]
    if history:
        out.append(F.concat("hist", F.array(rank)).alias("hist"))
    return summed.select(*out)


def steps(ids: DataFrame, edges: DataFrame, iterations: int, reset: float = 0.15,
          store: StepStore | None = None, save_every: int = 5, cut_every: int = 5,
          history: bool = False) -> Iterator[tuple[int, DataFrame, DataFrame]]:
    """Yield ``(step, ranks, message_edges)`` for step 0 (all 1.0) through ``iterations``.

    With a ``store``, ranks are written every ``save_every`` steps and at the end, and a run
    resumes from the latest saved step; otherwise the lineage is cut every ``cut_every`` steps. With ``history``, the
    table of each cut stays and lists the ranks since the one before, so a vertex never carries more than those.
    """
    message_edges, hot = prepare(ids, edges)
    start = 0
    init = ids.select("id", F.lit(1.0).alias("rank"))
    if history:
        init = init.withColumn("hist", F.array(F.col("rank")))
    ranks = init
    if store is not None and not history:
        saved = store.latest_step()
        if saved is not None and 0 < saved <= iterations:
            start, ranks = saved, store.load(saved)
    yield start, ranks, message_edges
    spark = edges.sparkSession
    previous_cut = None
    for s in range(start + 1, max(iterations, 0) + 1):
        ranks = step(message_edges, ranks, reset, history, hot)
        if store is not None and (s % save_every == 0 or s == iterations):
            ranks = store.save(ranks, s)
        elif history and (s % cut_every == 0 or s == iterations):
            ranks = materialize(ranks, "rank-history")
            yield s, ranks, message_edges
            ranks = ranks.withColumn("hist", F.array("rank"))
            continue
        elif s % cut_every == 0 or s == iterations:
            ranks, path = materialize_at(ranks, "ranks")
            if previous_cut is not None:
                discard(spark, previous_cut)
            previous_cut = path
        yield s, ranks, message_edges


def pagerank(ids: DataFrame, edges: DataFrame, iterations: int, reset: float = 0.15,
             store: StepStore | None = None, save_every: int = 5) -> DataFrame:
    """Ranks after ``iterations`` steps: ``(id, rank, out_degree)``. Zero or fewer steps leave 1.0."""
    ranks = message_edges = None
    for _s, ranks, message_edges in steps(ids, edges, iterations, reset, store, save_every):
        pass
    degrees = message_edges.where("own").select(F.col("src").alias("id"), F.col("weight").cast("bigint").alias("out_degree"))
    result = materialize(ranks.join(degrees, "id").select("id", "rank", "out_degree"), "pagerank")
    message_edges.unpersist()
    return result


def convergence(ids: DataFrame, edges: DataFrame, iterations: int, reset: float = 0.15, cut_every: int = 5) -> DataFrame:
    """Per step: ``(step, rank_sum, l1_change, max_change, n_vertices)``.

    The saved tables of all cuts hold the ranks of every step, so one aggregation over them gives all statistics.
    """
    changes = message_edges = None
    for s, ranks, message_edges in steps(ids, edges, iterations, reset, cut_every=cut_every, history=True):
        if s == 0 or s % cut_every == 0 or s == iterations:
            pairs = F.arrays_zip(F.slice("hist", 2, cut_every).alias("r"), F.slice("hist", 1, F.size("hist") - 1).alias("p"))
            some = ranks.select((s + 2 - F.size("hist")).alias("first"), F.posexplode(pairs).alias("i", "rp"))
            changes = some if changes is None else changes.unionByName(some)
    change = F.abs(F.col("rp.r") - F.col("rp.p"))
    stats = (changes.groupBy((F.col("first") + F.col("i")).cast("bigint").alias("step"))
             .agg(F.sum("rp.r").alias("rank_sum"), F.sum(change).alias("l1_change"), F.max(change).alias("max_change"),
                  F.count("*").alias("n_vertices")))
    result = materialize(stats, "pagerank-convergence")
    message_edges.unpersist()
    return result
