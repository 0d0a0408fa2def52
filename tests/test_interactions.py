"""Joint effects of feature pairs: SQL of the result, and the reciprocal law."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.interactions import pair_interactions
from tessera.plans import evaluate
from tests.conftest import assert_same, duck


def test_matches_sql(spark, folder, odd_folder):
    for path in (folder, odd_folder):
        assert_same(evaluate.feature_pair_interactions(spark, path), duck(path), evaluate.feature_pair_interactions_sql())


def test_swapped_labels_invert_the_ratio(spark):
    """A click happens mostly where exactly one of two features is present."""
    rows = [(1 if (i % 7 == 0) != ((i % 2) != (i // 2 % 2)) else -1, [5] * (i % 2) * 2 + [9] * (i // 2 % 2) + [1000 + i]) for i in range(200)]
    df = spark.createDataFrame(rows, "label int, index array<bigint>")
    found, swapped = (pair_interactions(d, 10).collect() for d in (df, df.withColumn("label", -F.col("label"))))
    assert [(r.feature_a, r.feature_b, r.n_both) for r in found] == [(5, 9, 50)]
    assert found[0].odds_ratio < 0.1 and abs(found[0].odds_ratio * swapped[0].odds_ratio - 1) < 1e-9
    assert pair_interactions(df.limit(0)).collect() == []
