"""Dense 1-based ranks over a total order without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single partition. Here the
rows are range-sorted in parallel, each row takes its position inside its sorted partition, and
a small per-partition count table turns those positions into global ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in ``order``, within ``partition_by`` groups.

    ``order`` must be a total order (break ties explicitly), so the ranks are deterministic.
    The sorted rows are checkpointed so that the partition positions used by both sides of the
    final join come from one materialisation. Without ``partition_by`` they stay in order, partition by partition.
    """
    keys = [F.col(c) for c in partition_by]
    sorted_rows = (df.orderBy(*keys, *order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_row", F.monotonically_increasing_id()))
    sorted_rows = checkpoint(sorted_rows)
    counts = (sorted_rows.groupBy("_part", *partition_by)
              .agg(F.count("*").alias("_n"), F.min("_row").alias("_first")))
    offset_window = (Window.partitionBy(*partition_by).orderBy("_part")
                     .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(offset_window), F.lit(0)))
    offsets = offsets.select("_part", *partition_by, "_offset", "_first")
    ranked = (sorted_rows.join(offsets if partition_by else F.broadcast(offsets), ["_part", *partition_by])
              .withColumn(rank_col, F.col("_offset") + F.col("_row") - F.col("_first") + 1)
              .drop("_part", "_row", "_offset", "_first"))
    return ranked


def small_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
               partition_by: Sequence[str] = ()) -> DataFrame:
    """``row_number`` for inputs already bounded in size, such as a top-k result."""
    window = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window).cast("bigint"))


def running_sums(df: DataFrame, order: str, values: Sequence[str]) -> DataFrame:
    """Add ``<value>_before`` for each of ``values``: its sum over all rows with a smaller ``order``.

    ``order`` must be distinct. Rows are sorted in parallel; only one row per partition passes through a single
    task, to add up what lies before each partition.
    """
    parted = checkpoint(df.orderBy(order).withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parted.groupBy("_part").agg(*[F.sum(v).alias(v) for v in values])
    offsets = totals.select("_part", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    summed = parted.join(F.broadcast(offsets), "_part")
    return summed.select(*df.columns, *[(F.col(f"_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(f"{v}_before")
                                        for v in values])
