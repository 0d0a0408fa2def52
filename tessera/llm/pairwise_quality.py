"""Document quality by Bradley-Terry pairwise ranking.

A document's strength is a weighted sum of its features. Given a good and a poor document, the
model says that the good one wins with probability ``sigmoid(strength difference)``; the weights
minimise the logistic loss over many such pairs, that is, over differences of feature vectors. All
labelled rows take part: they are dealt into buckets, and each good row of a bucket meets each poor one.
The threshold is the quantile of the strengths that leaves out as many labelled rows as are labelled poor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import row_key, text_of
from tessera.llm.shapes import FEATURES, text_shape
from tessera.operators.ranking import global_rank
from tessera.session import checkpoint, ship_package

#: Labelled rows in a bucket, and how many of either label it has at least, on average; rarer ones are in several buckets.
BUCKET_ROWS, LEAST_OF_LABEL = 1000, 20

#: Slope and curvature of the loss, summed over pairs, and the number of pairs.
Sums = tuple[np.ndarray, np.ndarray, float]


def _strength(features: Column, weights: list[float]) -> Column:
    return sum((features[i] * F.lit(w) for i, w in enumerate(weights)), F.lit(0.0))


@dataclass
class Ranking:
    """Weights of the features, the threshold on their sum, and the score given at the threshold."""

    weights: list[float]
    threshold: float
    cut: float

    def score(self, features: Column) -> Column:
        """A score from 0 to 1 that is at least ``cut`` exactly where the strength reaches the threshold."""
        strength = _strength(features, self.weights)
        offset = float(np.log(self.cut / (1 - self.cut)))
        margin = strength - F.lit(self.threshold)
        return F.when(margin >= 0, F.greatest(F.lit(self.cut), 1 / (1 + F.exp(-(margin + offset))))).otherwise(
            1 / (1 + F.exp(-(margin + offset))))


def _pair_sums(better: np.ndarray, worse: np.ndarray, weights: np.ndarray) -> Sums:
    """Sums over all pairs of a good and a poor row, without forming the differences of their features."""
    lose = 1 / (1 + np.exp((better @ weights)[:, None] - (worse @ weights)[None, :]))
    bend = lose * (1 - lose)
    cross = better.T @ bend @ worse
    curve = (better.T * bend.sum(axis=1)) @ better + (worse.T * bend.sum(axis=0)) @ worse - cross - cross.T
    return worse.T @ lose.sum(axis=0) - better.T @ lose.sum(axis=1), curve, float(lose.size)


def _least_loss(sums: Callable[[np.ndarray], Sums], width: int, ridge: float = 1e-3) -> np.ndarray:
    """Newton steps on the mean logistic loss of the pairs."""
    weights = np.zeros(width)
    for _ in range(30):
        slope, curve, pairs = sums(weights)
        step = np.linalg.solve(curve / pairs + ridge * np.eye(width), slope / pairs + ridge * weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_ranking(features: np.ndarray, good: np.ndarray, cut: float = 0.3) -> Ranking:
    """Fit the ranking on a few labelled rows in memory. Without both labels there is nothing to rank: all pass."""
    better, worse = features[good == 1], features[good == 0]
    if not len(better) or not len(worse):
        return Ranking([0.0] * features.shape[1], 0.0, cut)
    spread = features.std(axis=0)
    spread[spread == 0] = 1.0
    weights = _least_loss(lambda w: _pair_sums(better / spread, worse / spread, w), features.shape[1]) / spread
    strengths = np.sort(features @ weights)
    return Ranking([float(w) for w in weights], float(strengths[len(worse) - 1:len(worse) + 1].mean()), cut)


def fit_ranking_on_all(labelled: DataFrame, cut: float = 0.3) -> Ranking:
    """Fit the ranking on all rows of ``labelled`` (``_key, features, _good``); only sums reach the driver."""
    width = len(FEATURES)
    spreads = [F.stddev_pop(F.col("features")[i]) for i in range(width)]
    n_good, n_poor, *spread = labelled.agg(F.count_if(F.col("_good") == 1), F.count_if(F.col("_good") == 0), *spreads).first()
    if not n_good or not n_poor:
        return Ranking([0.0] * width, 0.0, cut)
    spread = np.array([s or 1.0 for s in spread])
    n_buckets = -(-(n_good + n_poor) // BUCKET_ROWS)
    good_copies, poor_copies = (min(n_buckets, -(-LEAST_OF_LABEL * n_buckets // n)) for n in (n_good, n_poor))
    copies = F.when(F.col("_good") == 1, good_copies).otherwise(poor_copies)
    dealt = labelled.select("features", "_good", F.xxhash64("_key").alias("h"), F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"))
    buckets = checkpoint(dealt.groupBy(F.pmod(F.pmod("h", F.lit(n_buckets)) + F.col("copy"), F.lit(n_buckets)).alias("bucket")).agg(
        F.flatten(F.collect_list(F.when(F.col("_good") == 1, F.col("features")))).alias("better"),
        F.flatten(F.collect_list(F.when(F.col("_good") == 0, F.col("features")))).alias("worse")).drop("bucket"))

    def sums(weights: np.ndarray) -> Sums:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(width + width * width + 1)
            for batch in batches:
                for sides in zip(batch.column(0), batch.column(1)):
                    better, worse = (side.values.to_numpy().reshape(-1, width) / spread for side in sides)
                    slope, curve, pairs = _pair_sums(better, worse, weights)
                    total += np.concatenate([slope, curve.reshape(-1), [pairs]])
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["total"])

        total = np.sum([row.total for row in buckets.mapInArrow(add, "total array<double>").collect()], axis=0)
        return total[:width], total[width:-1].reshape(width, width), total[-1]

    weights = [float(w) for w in _least_loss(sums, width) / spread]
    strengths = labelled.select("_key", _strength(F.col("features"), weights).alias("strength"))
    ranked = global_rank(strengths, [F.col("strength"), F.col("_key")])
    return Ranking(weights, ranked.where(F.col("rank").isin(n_poor, n_poor + 1)).agg(F.avg("strength")).first()[0], cut)


def describe(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``<id_col>, _key, features`` for each row of ``docs``."""
    ship_package(docs.sparkSession)

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_shape(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.float64()))], names=["id", "_key", "features"])

    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("_key"), text_of(text_col).alias("text"))
    described = rows.mapInArrow(shapes, f"id {dict(docs.dtypes)[id_col]}, _key string, features array<double>")
    return checkpoint(described).withColumnRenamed("id", id_col)


def rank_quality(docs: DataFrame, labels: DataFrame, train: Column | None = None, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "quality", cut: float = 0.3) -> DataFrame:
    """``<id_col>, score, predicted, _key`` for each row of ``docs``.

    ``labels`` holds ``<id_col>, <label_col>`` (1 good, 0 poor). The ranking is fitted on all
    labelled rows for which ``train`` holds. Every row gets a score, empty and null texts too.
    """
    described = describe(docs, id_col, text_col)
    known = labels.filter(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.min(label_col).alias("_good"))
    labelled = described.join(known, id_col).filter(F.lit(True) if train is None else train)
    ranking = fit_ranking_on_all(checkpoint(labelled.select("_key", "features", F.col("_good").cast("int").alias("_good"))), cut)
    scored = described.withColumn("score", ranking.score(F.col("features")))
    return scored.select(id_col, "score", (F.col("score") >= cut).cast("int").alias("predicted"), "_key")
