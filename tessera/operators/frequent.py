"""Frequent items without shuffling the rare ones: a mergeable sketch proposes them, a second pass counts them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.anagrams import tokenize

#: The most items that Spark's sketch can track.
MOST_TRACKED = 1_000_000


def frequent_tokens(lines: DataFrame, share: float) -> DataFrame:
    """``token, n``: every token with at least ``share`` of all occurrences in ``lines``, counted exactly.

    The sketch that tracks ``m`` items is off by less than ``2.7 / m`` of all occurrences and lists every item above twice
    its error. With ``m = 8 / share`` no frequent token is missed, and the at most ``m`` tokens it lists are
    broadcast to the second pass, which counts nothing else. Below a share of 8 in a million, which the sketch
    can't tell apart, all tokens are counted.
    """
    found = tokenize(lines)
    tracked = int(8 / share) + 1
    if tracked > MOST_TRACKED:
        counts = found.groupBy("token").agg(F.count("*").alias("n"))
        total = counts.agg(F.sum("n")).first()[0] or 0
        return counts.where(F.col("n") >= share * total)
    sketch = found.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(token, {tracked}, {tracked})").alias("items"))
    listed = sketch.select("total", F.explode("items.item").alias("token"))
    return (found.join(F.broadcast(listed), "token").groupBy("token", "total").agg(F.count("*").alias("n"))
            .where(F.col("n") >= share * F.col("total")).select("token", "n"))
