"""Click-model jobs: the worked four-example case, SQL statements, kernels and brute-force checks."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import learn as L
from tessera.plans import learn
from tessera.session import materialize
from tests.conftest import assert_same, duck, spark_rows

# Worked examples: (shard, pos, label, index, value)
WORKED = [(0, 0, 1, [0, 2], [1.0, 0.5]), (0, 1, -1, [0, 3], [1.0, -1.0]),
          (1, 0, -1, [1, 2], [2.0, 1.0]), (1, 1, 1, [0, 1], [1.0, -1.0])]


@pytest.fixture()
def positions(spark):
    """The worked examples together with their positions, so one table serves as both."""
    rows = [(s, p, s, p, y, i, v, 2) for s, p, y, i, v in WORKED]
    return spark.createDataFrame(rows, "shard int, pos bigint, file_no int, rec_no bigint, label bigint, "
                                       "index array<bigint>, value array<float>, shard_size bigint")


def weights(state):
    got = {r.feature: r.weight for r in state.changes.collect()}
    return [got.get(f, 1.0) for f in range(5)]


def close(a, b):
    return all(abs(x - y) < 1e-8 for x, y in zip(a, b))


def test_worked_updates(spark, positions):
    deltas = {(r.shard, r.draw, r.feature): r.delta
              for r in L.step_updates(L.batches(positions, positions, 0, 1, 2), None, None).collect()}
    assert abs(deltas[(0, 0, 0)] - 0.001824255) < 1e-8 and abs(deltas[(0, 0, 2)] - 0.000912128) < 1e-8
    assert abs(deltas[(0, 1, 0)] + 0.005) < 1e-8 and abs(deltas[(0, 1, 3)] - 0.005) < 1e-8
    assert abs(deltas[(1, 0, 1)] + 0.019051483) < 1e-8 and abs(deltas[(1, 0, 2)] + 0.009525741) < 1e-8


def test_worked_training(spark, positions):
    one = L.train_sync(positions, positions, 1, 1)
    assert close(weights(one), [1.001824255, 0.980948517, 0.991386386, 1, 1])
    two = L.train_sync(positions, positions, 2, 1)
    assert close(weights(two), [1.001767507, 0.976000705, 0.991386386, 1.005004561, 1])
    batch2 = L.train_sync(positions, positions, 1, 2)
    assert close(weights(batch2), [1.001824255, 0.975948517, 0.991386386, 1.005, 1])


def test_worked_local_steps(spark, positions):
    assert close(weights(L.train_local(positions, positions, 1, 1)), [1.001824255, 0.980948517, 0.991386386, 1, 1])
    assert close(weights(L.train_local(positions, positions, 1, 2)), [1.001772067, 0.975996145, 0.991386386, 1.005004561, 1])


def test_worked_error_rate(spark, positions):
    scored = L.predictions(L.margins(positions, ["shard", "pos"], None))
    assert scored.agg(F.avg(F.col("is_error").cast("double"))).first()[0] == 0.75
    empty = spark.createDataFrame([(0, 1, [], [])], "k int, label bigint, index array<bigint>, value array<float>")
    assert L.predictions(L.margins(empty, ["k"], None)).first().is_error


def test_split_examples(spark, small_folder):
    ex = spark.read.parquet(os.path.join(small_folder, "click_examples.parquet"))
    train, test = L.split_examples(ex)
    assert train.where("file_no > 21").count() == 0 and test.where("file_no <> 22").count() == 0
    assert train.count() + test.count() == ex.count()
    assert {r.shard for r in train.where("file_no IN (4, 5, 21)").select("shard", "file_no").distinct().collect()} \
        == {0, 1, 4}


def test_schedule():
    assert L.schedule(31, 10, 5, 15) == [(10, "small"), (15, "full"), (20, "small"), (25, "small"), (30, "full")]


def test_window_errors_cover_wrapping_windows(spark):
    test = spark.createDataFrame([(p, 1 if p % 3 else -1, [0], [1.0]) for p in range(7)],
                                 "pos bigint, label bigint, index array<bigint>, value array<float>")
    errors = [0 if p % 3 else 1 for p in range(7)]
    for offset, n in [(0, 2), (5, 4), (6, 17), (3, 7)]:
        got = L.window_errors(test, 7, offset, n, None, None).first().n_errors
        assert got == sum(errors[(offset + k) % 7] for k in range(n))


def _sequential_local(examples, rounds, steps, lr=0.01):
    """Plain Python local-step SGD for comparison."""
    w: dict[int, float] = {}
    shards = {}
    for s, p, y, idx, val in examples:
        shards.setdefault(s, []).append((p, y, idx, val))
    for s in shards:
        shards[s].sort()
    for r in range(rounds):
        total: dict[int, float] = {}
        for s, rows in shards.items():
            copy = dict(w)
            for j in range(steps):
                _p, y, idx, val = rows[(r * steps + j) % len(rows)]
                z = sum(copy.get(f, 1.0) * x for f, x in zip(idx, val))
                g = lr * y / (1.0 + math.exp(y * z)) if y * z < 700 else 0.0
                for f, x in zip(idx, val):
                    copy[f] = copy.get(f, 1.0) + g * x
            for f, v in copy.items():
                total[f] = total.get(f, 0.0) + v - w.get(f, 1.0)
        for f, d in total.items():
            w[f] = w.get(f, 1.0) + d
    return w


def test_local_steps_match_plain_python(spark, small_folder):
    ex = spark.read.parquet(os.path.join(small_folder, "click_examples.parquet"))
    pos = L.shard_positions(ex)
    assert set(pos.columns) == {"file_no", "rec_no", "shard", "pos", "shard_size"}  # no feature list is sorted or saved
    rows = [(r.shard, r.pos, r.label, list(r["index"]), [float(x) for x in r["value"]])
            for r in pos.join(ex, ["file_no", "rec_no"]).collect()]
    want = _sequential_local(rows, 3, 4)
    got = {r.feature: r.weight for r in L.train_local(pos, ex, 3, 4).changes.collect()}
    assert set(got) == set(want)
    assert all(abs(got[f] - want[f]) < 1e-9 for f in want)


def test_single_local_step_is_synchronous(spark, small_folder):
    ex = spark.read.parquet(os.path.join(small_folder, "click_examples.parquet"))
    pos = L.shard_positions(ex)
    assert spark_rows(L.train_local(pos, ex, 4, 1).changes) == spark_rows(L.train_sync(pos, ex, 4, 1).changes)


SQL_CASES = [
    (learn.example_validation_report, learn.EXAMPLE_VALIDATION_REPORT_SQL),
    (learn.feature_frequencies, learn.FEATURE_FREQUENCIES_SQL),
    (learn.top_features, learn.TOP_FEATURES_SQL),
    (learn.duplicate_examples, learn.DUPLICATE_EXAMPLES_SQL),
    (learn.feature_click_rates, learn.FEATURE_CLICK_RATES_SQL),
    (learn.model_coverage, learn.MODEL_COVERAGE_SQL),
    (learn.shard_positions, learn.SHARD_POSITIONS_SQL),
    (learn.take_batch, learn.take_batch_sql()),
    (learn.example_margins, learn.EXAMPLE_MARGINS_SQL),
    (learn.example_updates, learn.example_updates_sql()),
    (learn.score_test_examples, learn.SCORE_TEST_EXAMPLES_SQL),
    (learn.model_error_rate, learn.MODEL_ERROR_RATE_SQL),
    (learn.error_rate_per_file, learn.ERROR_RATE_PER_FILE_SQL),
    (learn.sync_sgd_training, learn.sync_sgd_training_sql()),
    (learn.sgd_resume_from_snapshot, learn.sgd_resume_from_snapshot_sql()),
    (learn.sgd_step_upsert, learn.sgd_step_upsert_sql()),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("job,sql", SQL_CASES[:9], ids=[j.__name__ for j, _ in SQL_CASES[:9]])
def test_matches_sql_on_odd_rows(spark, odd_folder, job, sql):
    assert_same(job(spark, odd_folder), duck(odd_folder), sql)


def test_larger_batches_match_sql(spark, folder):
    con = duck(folder)
    assert_same(learn.sync_sgd_training(spark, folder, steps=3, batch=7), con, learn.sync_sgd_training_sql(3, 7))
    assert_same(learn.take_batch(spark, folder, step=3, batch=2000), con, learn.take_batch_sql(3, 2000))


def test_stopped_run_resumes_to_same_weights(spark, folder, tmp_out):
    full = spark_rows(learn.sync_sgd_training(spark, folder, steps=12, out_dir=os.path.join(tmp_out, "a")))
    learn.sync_sgd_training(spark, folder, steps=10, out_dir=os.path.join(tmp_out, "b"))
    resumed = spark_rows(learn.sync_sgd_training(spark, folder, steps=12, out_dir=os.path.join(tmp_out, "b")))
    assert resumed == full


def test_snapshot_resume_equals_an_uninterrupted_run(spark, folder, tmp_out):
    full = spark_rows(learn.sgd_resume_from_snapshot(spark, folder, steps=10, out_dir=os.path.join(tmp_out, "a")))
    out = os.path.join(tmp_out, "b")
    half = spark_rows(learn.sgd_resume_from_snapshot(spark, folder, steps=5, out_dir=out))
    assert half != full
    assert spark_rows(learn.sgd_resume_from_snapshot(spark, folder, steps=10, out_dir=out)) == full
    assert spark_rows(learn.sgd_resume_from_snapshot(spark, folder, steps=10, out_dir=out)) == full


def test_learning_curve_log(spark, folder, tmp_out):
    curve = learn.sync_sgd_learning_curve(spark, folder, total_steps=31, batch=1, start=10, small_every=5, small_n=2,
                                          full_every=15, full_n=4, out_dir=tmp_out)
    rows = curve.orderBy("iteration").collect()
    assert [(r.iteration, r.kind, r.n) for r in rows] == [(10, "small", 2), (15, "full", 4), (20, "small", 2),
                                                         (25, "small", 2), (30, "full", 4)]
    full_log = spark.read.text(os.path.join(tmp_out, "errors", "full")).collect()
    assert sorted(r.value for r in full_log) == sorted(f"{r.error_pct} after {r.iteration}" for r in rows
                                                       if r.kind == "full")


def _heldout_errors(spark, folder, weights, offset, n):
    """Errors on ``n`` valid test rows from ``offset`` on, wrapping at the end, in plain Python."""
    ex = L.valid_examples(spark.read.parquet(os.path.join(folder, "click_examples.parquet")).where("file_no = 22"))
    rows = ex.orderBy("rec_no").collect()
    wrong = [r.label * sum(weights.get(f, 1.0) * x for f, x in zip(r["index"], r["value"])) <= 0 for r in rows]
    return sum(wrong[(offset + k) % len(wrong)] for k in range(n))


def test_local_learning_curve_counts_errors(spark, small_folder, tmp_out):
    curve = learn.local_sgd_learning_curve(spark, small_folder, total_rounds=5, local_steps=3, start=2, small_every=2,
                                           small_n=50, out_dir=tmp_out)
    ex = spark.read.parquet(os.path.join(small_folder, "click_examples.parquet"))
    rows = [(r.shard, r.pos, r.label, list(r["index"]), [float(x) for x in r["value"]])
            for r in L.shard_positions(ex).join(ex, ["file_no", "rec_no"]).collect()]
    want = [(i, 50, _heldout_errors(spark, small_folder, _sequential_local(rows, i + 1, 3), 50 * k, 50))
            for k, i in enumerate((2, 4))]
    assert [(r.iteration, r.n, r.n_errors) for r in curve.orderBy("iteration").collect()] == want


def test_sync_learning_curve_counts_errors(spark, small_folder, tmp_out):
    curve = learn.sync_sgd_learning_curve(spark, small_folder, total_steps=7, batch=1, start=3, small_every=3, small_n=60,
                                          out_dir=tmp_out)
    ex = spark.read.parquet(os.path.join(small_folder, "click_examples.parquet"))
    rows = [(r.shard, r.pos, r.label, list(r["index"]), [float(x) for x in r["value"]])
            for r in L.shard_positions(ex).join(ex, ["file_no", "rec_no"]).collect()]
    want = [(i, 60, _heldout_errors(spark, small_folder, _sequential_local(rows, i + 1, 1), 60 * k, 60))
            for k, i in enumerate((3, 6))]
    assert [(r.iteration, r.n, r.n_errors) for r in curve.orderBy("iteration").collect()] == want


def test_more_shards_than_the_default_train_together(spark, small_folder):
    shards = [[i] for i in range(22)]
    ex = spark.read.parquet(os.path.join(small_folder, "click_examples.parquet"))
    rows = [(r.shard, r.pos, r.label, list(r["index"]), [float(x) for x in r["value"]])
            for r in L.shard_positions(ex, shards).join(ex, ["file_no", "rec_no"]).collect()]
    want = _sequential_local(rows, 2, 3)
    got = {r.feature: r.weight for r in learn.async_sgd_training(spark, small_folder, 2, 3, shards).collect()}
    assert set(got) == set(want) and all(abs(got[f] - want[f]) < 1e-9 for f in want)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_click_model_beats_majority(spark, tmp_out, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    model = learn.train_click_model(spark, folder, out_dir=tmp_out)
    assert model.where(F.isnan("weight") | F.col("weight").isin(float("inf"), float("-inf"))).count() == 0
    report = spark.read.parquet(os.path.join(tmp_out, "heldout")).first()
    assert report.error_pct <= 0.75 * report.majority_error_pct


@pytest.mark.parametrize("job, points", [(learn.sync_sgd_learning_curve, "ssssf"), (learn.local_sgd_learning_curve, "ssf")])
def test_default_curves_pass_over_all_examples(spark, small_folder, job, points):
    rows = job(spark, small_folder).orderBy("iteration").collect()
    assert "".join(r.kind[0] for r in rows) == points
    assert all(r.n == (2_000_000 if r.kind == "full" else 10_000) for r in rows)


def test_positions_of_drawn_files_equal_those_of_all(spark, small_folder):
    ex = spark.read.parquet(os.path.join(small_folder, "click_examples.parquet"))
    every = {tuple(r) for r in L.shard_positions(ex).select("shard", "pos", "file_no", "rec_no", "shard_size").collect()}
    sizes = {r[0]: r[4] for r in every}
    for first, last in ((0, 1), (21, 60), (95, 230), (10**9, 10**9 + 3), (0, 10**6), (4, 4)):
        found = {tuple(r) for r in L.drawn_positions(ex, first, last).select("shard", "pos", "file_no", "rec_no", "shard_size").collect()}
        assert found <= every
        wanted = {(s, i % m) for s, m in sizes.items() for i in range(first, min(last, first + m))}
        assert wanted <= {r[:2] for r in found}
        assert {r[2] for r in found} == {r[2] for r in every if r[:2] in wanted}  # no file is sorted in vain


def test_examples_are_trained_on_whole(spark, monkeypatch):
    saved = []

    def save(df, name="table"):
        table = materialize(df, name)
        saved.append(table.count())
        return table
    monkeypatch.setattr(L, "materialize", save)
    made = spark.range(200).selectExpr("0 AS file_no", "id AS rec_no", "id % 2 * 2 - 1 AS label", "array(1L, 2L, 3L) AS index",
                                       "array(1f, 2f, float(id % 2)) AS value")
    trained = {r.feature: r.weight for r in L.train_averaged(made, chunk_size=50, iterations=20).collect()}
    assert trained.keys() == {1, 2, 3} and trained[3] > 0
    assert max(saved) <= 3 * 4  # a row per chunk and feature, not per example and feature


def test_local_rounds_send_examples_whole(spark):
    made = spark.range(8).selectExpr("0 AS shard", "id AS draw", "1L AS label", "array(1L, 1L, 2L) AS index", "array(1f, 2f, 1f) AS value")
    moved = L.local_round(made, None, None)
    assert "FlatMapCoGroupsInArrow" in moved._jdf.queryExecution().executedPlan().toString()
    w = {1: 1.0, 2: 1.0}
    for _ in range(8):
        scale = 0.01 / (1 + math.exp(3 * w[1] + w[2]))
        w = {1: w[1] + 3 * scale, 2: w[2] + scale}
    assert {r.feature: pytest.approx(r.weight) for r in moved.collect()} == w
