"""Backtests and ranking quality of click models."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import click_history
from tessera.operators.click_history import predict_from_history, ranking_quality
from tessera.operators.learn import valid_examples
from tessera.plans import evaluate
from tessera.sources.tables import click_examples
from tests.conftest import assert_same, duck, spark_rows


def scored(spark, rows):
    return spark.createDataFrame(rows, "label bigint, margin double")


def test_auc_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, -1, -1]), rng.choice([rng.gauss(0, 2), float(rng.randint(-2, 2)), -0.0, 1e-12])) for _ in range(400)]
    got = ranking_quality(scored(spark, rows)).first()
    pairs = [(round(a, 9), round(b, 9)) for y, a in rows if y == 1 for z, b in rows if z == -1]
    assert got.auc == pytest.approx(sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs))
    assert got.log_loss == pytest.approx(sum(math.log1p(math.exp(-y * m)) for y, m in rows) / len(rows))
    assert (got.n, got.n_clicks) == (400, sum(y == 1 for y, _ in rows))


def test_quality_of_huge_margins_one_label_and_no_examples(spark):
    huge = ranking_quality(scored(spark, [(1, 1e6), (-1, 1e7), (-1, -1e8)])).first()
    assert huge.auc == 0.5 and huge.log_loss == pytest.approx(1e7 / 3) and huge.mean_probability == pytest.approx(2 / 3)
    assert tuple(ranking_quality(scored(spark, [(1, 0.0)])).first())[:3] == (1, 1, None)
    assert tuple(ranking_quality(scored(spark, [])).first()) == (0, 0, None, None, None)


def test_ranking_quality_in_sql(spark, folder, odd_folder):
    for place in (folder, odd_folder):
        assert_same(evaluate.heldout_ranking_quality(spark, place), duck(place), evaluate.HELDOUT_RANKING_QUALITY_SQL)


def test_backtest_beats_a_constant(spark, folder, tmp_out):
    got = evaluate.day_ahead_click_predictions(spark, folder, tmp_out)
    labels = valid_examples(spark.read.parquet(f"{folder}/click_examples.parquet")).select("file_no", "rec_no", "label")
    rows = got.join(labels, ["file_no", "rec_no"]).toPandas()
    assert len(rows) == labels.where("file_no > 0").count() == got.count()
    assert rows.probability.between(0, 1, inclusive="neither").all()
    late = rows[rows.file_no >= 12]
    share = (late.label == 1).mean()
    constant = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    loss = -(late.probability.where(late.label == 1, 1 - late.probability).map(math.log)).mean()
    assert loss <= 0.8 * constant
    reported = spark.read.parquet(f"{tmp_out}/log_loss")
    assert reported.count() == 22 and reported.agg(F.sum("n")).first()[0] == len(rows)


def test_later_files_and_own_labels_change_nothing(spark, small_folder):
    examples = valid_examples(spark.read.parquet(f"{small_folder}/click_examples.parquet"))
    before = {(r.file_no, r.rec_no): r.probability for r in predict_from_history(examples).collect() if r.file_no <= 9}
    changed = examples.withColumn("label", F.when(F.col("file_no") >= 9, -F.col("label")).otherwise(F.col("label"))).where("file_no < 15")
    after = {(r.file_no, r.rec_no): r.probability for r in predict_from_history(changed).collect() if r.file_no <= 9}
    assert before == pytest.approx(after)


def test_history_sends_examples_whole(spark, small_folder):
    examples = valid_examples(click_examples(spark, small_folder))
    rates = click_history.earlier_rates(examples)
    at_once, in_parts = (click_history.history_scores(examples, rates, size) for size in (300_000, 100))
    assert "Generate" not in in_parts._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(at_once) == spark_rows(in_parts)
