"""Click-model jobs over ``click_examples`` and the saved ``model_weights`` snapshot.

Valid examples have label 1 or -1, equal-length ``index`` and ``value`` and every id in
``[0, 33762578)``. Files 0-21 form five training shards; file 22 is held out for testing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.learn import (LEARNING_RATE, NUM_FEATURES, SHARD_FILES, TEST_FILE, is_usable, is_valid,
                                     sigmoid)
from tessera.operators import learn as lr_ops
from tessera.operators.iterative import StepStore
from tessera.operators.ranking import small_rank
from tessera.session import job_dir, materialize
from tessera.sources.tables import click_examples, model_weights

TRAIN_FILES = tuple(range(0, 22))

# Valid examples, shards, positions and weights in SQL, shared by the statements below.
_VALID_SQL = f"""
ex AS (SELECT * FROM click_examples
       WHERE label IN (1, -1) AND len(index) = len(value)
         AND coalesce(list_bool_and(list_transform(index, lambda x: x >= 0 AND x < {NUM_FEATURES})), true)),
usable AS (SELECT * FROM click_examples
       WHERE len(index) = len(value) AND coalesce(list_bool_and(list_transform(index, lambda x: x >= 0 AND x < {NUM_FEATURES})), true)),
tr AS (SELECT * FROM ex WHERE file_no BETWEEN 0 AND 21),
pos AS (SELECT *, CASE WHEN file_no <= 4 THEN 0 WHEN file_no <= 9 THEN 1 WHEN file_no <= 14 THEN 2
                       WHEN file_no <= 19 THEN 3 ELSE 4 END AS shard FROM tr),
sp AS (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY file_no, rec_no) - 1 AS pos,
              count(*) OVER (PARTITION BY shard) AS m FROM pos),
mw AS (SELECT feature, CAST(weight AS DOUBLE) AS weight FROM model_weights)
"""

EXAMPLE_VALIDATION_REPORT_SQL = f"""
SELECT file_no, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE label IS NULL) AS BIGINT) AS n_null_label,
  CAST(count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN (1, -1)) AS BIGINT) AS n_bad_label,
  CAST(count(*) FILTER (WHERE len(index) <> len(value)) AS BIGINT) AS n_length_mismatch,
  CAST(count(*) FILTER (WHERE NOT coalesce(list_bool_and(list_transform(index, lambda x: x >= 0 AND x < {NUM_FEATURES})), true)) AS BIGINT)
    AS n_bad_id,
  CAST(count(*) FILTER (WHERE len(index) = 0) AS BIGINT) AS n_empty,
  CAST(count(*) FILTER (WHERE len(index) <> len(list_distinct(index))) AS BIGINT) AS n_repeated_id,
  CAST(count(*) FILTER (WHERE label IN (1, -1) AND len(index) = len(value)
        AND coalesce(list_bool_and(list_transform(index, lambda x: x >= 0 AND x < {NUM_FEATURES})), true)) AS BIGINT) AS n_valid,
  CAST(count(*) FILTER (WHERE label = 1 AND len(index) = len(value)
        AND coalesce(list_bool_and(list_transform(index, lambda x: x >= 0 AND x < {NUM_FEATURES})), true)) AS BIGINT) AS n_clicks
FROM click_examples GROUP BY file_no
"""

FEATURE_FREQUENCIES_SQL = f"""
WITH {_VALID_SQL},
occ AS (SELECT file_no, rec_no, label, unnest(index) AS feature, unnest(value) AS x FROM tr)
SELECT feature, CAST(count(DISTINCT (file_no, rec_no)) AS BIGINT) AS n_examples, CAST(count(*) AS BIGINT) AS n_occurrences,
       CAST(count(DISTINCT (file_no, rec_no)) FILTER (WHERE label = 1) AS BIGINT) AS n_clicks,
       sum(CAST(x AS DOUBLE)) AS value_sum
FROM occ GROUP BY feature
"""

TOP_FEATURES_SQL = f"""
WITH {_VALID_SQL},
occ AS (SELECT DISTINCT file_no, rec_no, unnest(index) AS feature FROM tr),
c AS (SELECT feature, count(*) AS n_examples FROM occ GROUP BY feature)
SELECT CAST(row_number() OVER (ORDER BY n_examples DESC, feature) AS BIGINT) AS rank, feature,
       CAST(n_examples AS BIGINT) AS n_examples, n_examples / (SELECT count(*) FROM tr)::DOUBLE AS share
FROM c ORDER BY n_examples DESC, feature LIMIT 20
"""

DUPLICATE_EXAMPLES_SQL = """
WITH g AS (SELECT label, index, value, min((file_no, rec_no)) AS first, count(*) AS n_copies,
                  count(DISTINCT file_no) AS n_files
           FROM click_examples GROUP BY label, index, value HAVING count(*) >= 2)
SELECT CAST(first[1] AS INT) AS first_file_no, CAST(first[2] AS BIGINT) AS first_rec_no,
       CAST(n_copies AS BIGINT) AS n_copies, CAST(n_files AS BIGINT) AS n_files, label,
       CAST(len(index) AS BIGINT) AS n_features
FROM g
"""

FEATURE_CLICK_RATES_SQL = f"""
WITH {_VALID_SQL},
occ AS (SELECT DISTINCT file_no, rec_no, label, unnest(index) AS feature FROM tr),
c AS (SELECT feature, count(*) AS n_examples, count(*) FILTER (WHERE label = 1) AS n_clicks FROM occ GROUP BY feature),
b AS (SELECT (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS base FROM tr)
SELECT feature, CAST(n_examples AS BIGINT) AS n_examples, n_clicks / n_examples::DOUBLE AS click_rate,
       CASE WHEN b.base = 0 THEN NULL ELSE (n_clicks / n_examples::DOUBLE) / b.base END AS lift
FROM c, b WHERE n_examples >= 100
"""

MODEL_COVERAGE_SQL = f"""
WITH {_VALID_SQL},
occ AS (SELECT file_no, unnest(index) AS feature FROM usable),
j AS (SELECT o.file_no, o.feature, w.weight FROM occ o LEFT JOIN mw w ON o.feature = w.feature),
files AS (SELECT DISTINCT file_no FROM usable)
SELECT f.file_no, CAST(coalesce(count(j.feature), 0) AS BIGINT) AS n_positions,
       CAST(count(j.weight) AS BIGINT) AS n_covered,
       CAST(count(DISTINCT j.feature) AS BIGINT) AS n_distinct,
       CAST(count(DISTINCT j.feature) FILTER (WHERE j.weight IS NOT NULL) AS BIGINT) AS n_distinct_covered,
       avg(abs(j.weight - 1.0)) AS mean_abs_shift
FROM files f LEFT JOIN j ON f.file_no = j.file_no GROUP BY f.file_no
"""

SHARD_POSITIONS_SQL = f"""
WITH {_VALID_SQL}
SELECT file_no, rec_no, shard, CAST(pos AS BIGINT) AS pos, CAST(m AS BIGINT) AS shard_size FROM sp
"""


def take_batch_sql(step: int = 0, batch: int = 1) -> str:
    return f"""
WITH {_VALID_SQL},
sizes AS (SELECT DISTINCT shard, m FROM sp),
d AS (SELECT shard, k AS draw, ({step} * {batch} + k) % m AS pos FROM sizes, range({batch}) r(k))
SELECT d.shard, CAST(d.draw AS BIGINT) AS draw, CAST(d.pos AS BIGINT) AS pos, sp.file_no, sp.rec_no, sp.label
FROM d JOIN sp ON d.shard = sp.shard AND d.pos = sp.pos
"""


EXAMPLE_MARGINS_SQL = f"""
WITH {_VALID_SQL},
occ AS (SELECT file_no, rec_no, unnest(index) AS feature, unnest(value) AS x FROM usable),
j AS (SELECT o.file_no, o.rec_no, sum(coalesce(w.weight, 1.0) * x) AS margin, count(*) AS n_features,
             count(*) FILTER (WHERE w.weight IS NULL) AS n_unknown
      FROM occ o LEFT JOIN mw w ON o.feature = w.feature GROUP BY o.file_no, o.rec_no)
SELECT u.file_no, u.rec_no, coalesce(j.margin, 0.0) AS margin, CAST(coalesce(j.n_features, 0) AS BIGINT) AS n_features,
       CAST(coalesce(j.n_unknown, 0) AS BIGINT) AS n_unknown
FROM usable u LEFT JOIN j ON u.file_no = j.file_no AND u.rec_no = j.rec_no
"""

_SCORED_SQL = f"""
{_VALID_SQL},
occ AS (SELECT file_no, rec_no, unnest(index) AS feature, unnest(value) AS x FROM ex),
mg AS (SELECT o.file_no, o.rec_no, sum(coalesce(w.weight, 1.0) * x) AS margin
       FROM occ o LEFT JOIN mw w ON o.feature = w.feature GROUP BY o.file_no, o.rec_no),
scored AS (SELECT e.file_no, e.rec_no, e.label, coalesce(mg.margin, 0.0) AS margin,
                  CAST(sign(coalesce(mg.margin, 0.0)) AS BIGINT) AS prediction
           FROM ex e LEFT JOIN mg ON e.file_no = mg.file_no AND e.rec_no = mg.rec_no)
"""

SCORE_TEST_EXAMPLES_SQL = f"""
WITH {_SCORED_SQL}
SELECT rec_no, label, margin, prediction, 1.0 / (1.0 + exp(-margin)) AS probability, label <> prediction AS is_error
FROM scored WHERE file_no = {TEST_FILE}
"""

MODEL_ERROR_RATE_SQL = f"""
WITH {_SCORED_SQL}
SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE label <> prediction) AS BIGINT) AS n_errors,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE label <> prediction) / count(*) END
         AS error_pct,
       CAST(count(*) FILTER (WHERE margin = 0) AS BIGINT) AS n_zero_margin
FROM scored WHERE file_no = {TEST_FILE}
"""

ERROR_RATE_PER_FILE_SQL = f"""
WITH {_SCORED_SQL}
SELECT file_no, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE label <> prediction) AS BIGINT) AS n_errors,
       100.0 * count(*) FILTER (WHERE label <> prediction) / count(*) AS error_pct,
       100.0 * count(*) FILTER (WHERE label = 1) / count(*) AS click_pct
FROM scored GROUP BY file_no
"""


def _sgd_sql(steps: int, batch: int, first_step: int, with_base: bool, final: str) -> str:
    """Synchronous SGD unrolled into one CTE per step."""
    ctes = [_VALID_SQL.strip(), "sizes AS (SELECT DISTINCT shard, m FROM sp)"]
    if with_base:
        ctes.append("w0 AS (SELECT feature, weight, false AS touched FROM mw)")
    else:
        ctes.append("w0 AS (SELECT feature, weight, false AS touched FROM mw WHERE false)")
    for n, t in enumerate(range(first_step, first_step + steps)):
        ctes.append(f"""b{n} AS (SELECT sp.shard, r.k, sp.label, sp.index, sp.value FROM sizes
  JOIN range({batch}) r(k) ON true JOIN sp ON sp.shard = sizes.shard AND sp.pos = ({t} * {batch} + r.k) % sizes.m),
f{n} AS (SELECT shard, k, label, unnest(index) AS feature, CAST(unnest(value) AS DOUBLE) AS x FROM b{n}),
z{n} AS (SELECT f.shard, f.k, sum(coalesce(w.weight, 1.0) * f.x) AS z FROM f{n} f LEFT JOIN w{n} w
  ON f.feature = w.feature GROUP BY f.shard, f.k),
d{n} AS (SELECT f.feature, sum({LEARNING_RATE} * f.label * (1.0 - 1.0 / (1.0 + exp(-f.label * z.z))) * f.x) AS delta
  FROM f{n} f JOIN z{n} z ON f.shard = z.shard AND f.k = z.k GROUP BY f.feature),
w{n + 1} AS (SELECT coalesce(w.feature, d.feature) AS feature, coalesce(w.weight, 1.0) + coalesce(d.delta, 0.0) AS weight,
  coalesce(w.touched, false) OR d.feature IS NOT NULL AS touched FROM w{n} w FULL JOIN d{n} d ON w.feature = d.feature)""")
    return "WITH " + ",\n".join(ctes) + "\n" + final.format(last=f"w{steps}")


def sync_sgd_training_sql(steps: int = 10, batch: int = 1) -> str:
    """Synchronous SGD from all-ones weights in SQL, for tests."""
    return _sgd_sql(steps, batch, 0, False, "SELECT feature, weight FROM {last}")


def sgd_resume_from_snapshot_sql(first_step: int = 10, steps: int = 10, batch: int = 1) -> str:
    """Synchronous SGD resumed from the saved snapshot in SQL, for tests."""
    return _sgd_sql(steps, batch, first_step, True, "SELECT feature, weight FROM {last}")


def sgd_step_upsert_sql(step: int = 0, batch: int = 1) -> str:
    """One synchronous step merged into the snapshot in SQL, for tests."""
    return _sgd_sql(1, batch, step, True, "SELECT feature, weight, touched FROM {last}")


def example_updates_sql(step: int = 0, batch: int = 1) -> str:
    """Per-draw updates of one step under the snapshot in SQL, for tests."""
    base = _sgd_sql(1, batch, step, True, "SELECT 1")
    head = base[:base.rindex("SELECT 1")]
    return head + f"""
SELECT f.shard, CAST(f.k AS BIGINT) AS draw, f.feature,
       sum({LEARNING_RATE} * f.label * (1.0 - 1.0 / (1.0 + exp(-f.label * z.z))) * f.x) AS delta, any_value(z.z) AS margin
FROM f0 f JOIN z0 z ON f.shard = z.shard AND f.k = z.k GROUP BY f.shard, f.k, f.feature"""


def _examples(spark: SparkSession, folder: str) -> DataFrame:
    return click_examples(spark, folder)


def _snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return model_weights(spark, folder).select("feature", F.col("weight").cast("double").alias("weight"))


def _training(examples: DataFrame) -> DataFrame:
    return lr_ops.valid_examples(examples.where(F.col("file_no").isin(*TRAIN_FILES)))


def example_validation_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per record file: rows, each defect count, valid rows and clicks among them.

    Invalid rows are quarantined under ``<out>/rejects`` as ``(file_no, rec_no, reason)``.
    """
    out = out_dir or job_dir(spark, "example-validation")
    ex = _examples(spark, folder)
    lr_ops.example_rejects(ex).write.mode("overwrite").parquet(f"{out}/rejects")
    label, index, value = F.col("label"), F.col("index"), F.col("value")
    valid = is_valid(label, index, value)
    in_range = F.forall(index, lambda x: (x >= 0) & (x < NUM_FEATURES))
    return ex.groupBy("file_no").agg(
        F.count("*").alias("n_rows"),
        F.count_if(label.isNull()).alias("n_null_label"),
        F.count_if(label.isNotNull() & ~label.isin(1, -1)).alias("n_bad_label"),
        F.count_if(F.size(index) != F.size(value)).alias("n_length_mismatch"),
        F.count_if(~in_range).alias("n_bad_id"),
        F.count_if(F.size(index) == 0).alias("n_empty"),
        F.count_if(F.size(index) != F.size(F.array_distinct(index))).alias("n_repeated_id"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(valid & (label == 1)).alias("n_clicks"))


def _feature_rows(train: DataFrame) -> DataFrame:
    """Per position ``(feature, occ=1, ex=0, click=0, v=x)`` and per distinct feature of an example
    ``(feature, 0, 1, clicked, 0)``, so one shuffle gives both per-position and per-example counts."""
    clicked = (F.col("label") == 1).cast("int")
    per_pos = F.transform(F.arrays_zip("index", "value"), lambda p: F.struct(
        p["index"].alias("feature"), F.lit(1).alias("occ"), F.lit(0).alias("ex"), F.lit(0).alias("click"),
        p["value"].cast("double").alias("v")))
    per_ex = F.transform(F.array_distinct("index"), lambda f: F.struct(
        f.alias("feature"), F.lit(0).alias("occ"), F.lit(1).alias("ex"), clicked.alias("click"),
        F.lit(0.0).alias("v")))
    return train.select(F.inline(F.concat(per_pos, per_ex)))


def feature_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature over the valid training examples: examples, occurrences, clicks, value sum."""
    rows = _feature_rows(_training(_examples(spark, folder)))
    return rows.groupBy("feature").agg(
        F.sum("ex").cast("bigint").alias("n_examples"), F.sum("occ").cast("bigint").alias("n_occurrences"),
        F.sum("click").cast("bigint").alias("n_clicks"), F.sum("v").alias("value_sum"))


def _feature_examples(train: DataFrame) -> DataFrame:
    """``(feature, n_examples, n_clicks)`` counting each example once per distinct feature."""
    return (train.select((F.col("label") == 1).cast("int").alias("c"), F.explode(F.array_distinct("index")).alias("feature"))
            .groupBy("feature").agg(F.count("*").alias("n_examples"), F.sum("c").cast("bigint").alias("n_clicks")))


def top_features(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` features in the most training examples, with their share of examples."""
    train = _training(_examples(spark, folder))
    total = train.count()
    order = [F.col("n_examples").desc(), F.col("feature").asc()]
    top = _feature_examples(train).orderBy(*order).limit(k)
    return small_rank(top, order).select(
        "rank", "feature", "n_examples",
        (F.col("n_examples") / F.lit(total) if total else F.lit(None).cast("double")).alias("share"))


def duplicate_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of two or more examples with equal label, index and value lists.

    A first aggregation per (content, file) and a second per content keep both partial, so a
    group holding a large share of all rows is pre-counted inside each task.
    """
    ex = _examples(spark, folder)
    per_file = ex.groupBy("label", "index", "value", "file_no").agg(
        F.count("*").alias("n"), F.min("rec_no").alias("first_rec"))
    groups = per_file.groupBy("label", "index", "value").agg(
        F.sum("n").alias("n_copies"), F.count("*").alias("n_files"),
        F.min(F.struct("file_no", "first_rec")).alias("first"))
    return groups.where(F.col("n_copies") >= 2).select(
        F.col("first.file_no").alias("first_file_no"), F.col("first.first_rec").alias("first_rec_no"),
        F.col("n_copies").cast("bigint").alias("n_copies"), "n_files", "label",
        F.size("index").cast("bigint").alias("n_features"))


def feature_click_rates(spark: SparkSession, folder: str, min_examples: int = 100) -> DataFrame:
    """Click rate and lift over the overall click rate, for features in enough training examples."""
    train = _training(_examples(spark, folder))
    totals = train.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    base = (totals[1] / totals[0]) if totals[0] else None
    rates = _feature_examples(train).where(F.col("n_examples") >= min_examples) \
        .withColumn("click_rate", F.col("n_clicks") / F.col("n_examples"))
    lift = F.col("click_rate") / F.lit(base) if base else F.lit(None).cast("double")
    return rates.select("feature", "n_examples", "click_rate", lift.alias("lift"))


def model_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: feature positions and distinct ids, how many the snapshot covers, mean weight shift."""
    ex = _examples(spark, folder)
    usable = ex.where(is_usable(F.col("index"), F.col("value")))
    files = usable.select("file_no").distinct()
    occ = usable.select("file_no", F.explode("index").alias("feature"))
    snap = _snapshot(spark, folder)
    per_feature = (occ.groupBy("file_no", "feature").agg(F.count("*").alias("n"))
                   .join(snap, "feature", "left"))
    covered = F.col("weight").isNotNull()
    per_file = per_feature.groupBy("file_no").agg(
        F.sum("n").cast("bigint").alias("n_positions"),
        F.sum(F.when(covered, F.col("n")).otherwise(0)).cast("bigint").alias("n_covered"),
        F.count("*").alias("n_distinct"),
        F.count_if(covered).alias("n_distinct_covered"),
        F.sum(F.when(covered, F.col("n") * F.abs(F.col("weight") - 1.0))).alias("_shift"))
    return (files.join(per_file, "file_no", "left").select(
        "file_no",
        F.coalesce("n_positions", F.lit(0)).cast("bigint").alias("n_positions"),
        F.coalesce("n_covered", F.lit(0)).cast("bigint").alias("n_covered"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce("n_distinct_covered", F.lit(0)).cast("bigint").alias("n_distinct_covered"),
        F.when(F.col("n_covered") > 0, F.col("_shift") / F.col("n_covered")).alias("mean_abs_shift")))


def shard_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid training example with its shard, fixed position and shard size."""
    pos = lr_ops.shard_positions(_examples(spark, folder))
    return pos.select("file_no", "rec_no", "shard", "pos", "shard_size")


def take_batch(spark: SparkSession, folder: str, step: int = 0, batch: int = 1) -> DataFrame:
    """The examples each shard feeds to training step ``step`` with ``batch`` draws per shard."""
    ex = _examples(spark, folder)
    pos = lr_ops.drawn_positions(ex, step * batch, (step + 1) * batch)
    return lr_ops.batches(pos, ex, step, 1, batch).select("shard", "draw", "pos", "file_no", "rec_no", "label")


def example_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Margin of every usable example under the snapshot, with its feature and unknown-id counts."""
    ex = _examples(spark, folder).where(is_usable(F.col("index"), F.col("value")))
    m = lr_ops.margins(ex, ["file_no", "rec_no"], _snapshot(spark, folder))
    return m.select("file_no", "rec_no", "margin", "n_features", "n_unknown")


def example_updates(spark: SparkSession, folder: str, step: int = 0, batch: int = 1) -> DataFrame:
    """Per drawn example and feature, the update one synchronous step applies to the snapshot."""
    ex = _examples(spark, folder)
    pos = lr_ops.drawn_positions(ex, step * batch, (step + 1) * batch)
    drawn = lr_ops.batches(pos, ex, step, 1, batch)
    return lr_ops.step_updates(drawn, _snapshot(spark, folder), None).select("shard", "draw", "feature", "delta", "margin")


def _scored(spark: SparkSession, folder: str, test_only: bool) -> DataFrame:
    ex = _examples(spark, folder)
    if test_only:
        ex = ex.where(F.col("file_no") == TEST_FILE)
    valid = lr_ops.valid_examples(ex)
    return lr_ops.predictions(lr_ops.margins(valid, ["file_no", "rec_no"], _snapshot(spark, folder)))


def score_test_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction, probability and error flag of every held-out example under the snapshot."""
    s = _scored(spark, folder, True)
    return s.select("rec_no", "label", "margin", "prediction", sigmoid(F.col("margin")).alias("probability"), "is_error")


def model_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error rate of the snapshot over the whole test file."""
    s = _scored(spark, folder, True)
    return s.agg(F.count("*").alias("n"), F.count_if("is_error").alias("n_errors"),
                 F.try_divide(100.0 * F.count_if("is_error"), F.count("*")).alias("error_pct"),
                 F.count_if(F.col("margin") == 0).alias("n_zero_margin"))


def error_rate_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Error and click rate of the snapshot per record file, training files included."""
    s = _scored(spark, folder, False)
    return s.groupBy("file_no").agg(
        F.count("*").alias("n"), F.count_if("is_error").alias("n_errors"),
        (100.0 * F.count_if("is_error") / F.count("*")).alias("error_pct"),
        (100.0 * F.count_if(F.col("label") == 1) / F.count("*")).alias("click_pct"))


def sync_sgd_training(spark: SparkSession, folder: str, steps: int = 10, batch: int = 1,
                      out_dir: str | None = None) -> DataFrame:
    """Synchronous SGD from all-ones weights; the weights of every feature in a drawn example.

    Quarantines invalid examples under ``<out>/rejects``, saves the changed weights and step
    number under ``<out>/state`` (rerunning with the same ``out_dir`` resumes) and writes the
    final weights to ``<out>/weights``.
    """
    out = out_dir or job_dir(spark, "sync-sgd")
    ex = _examples(spark, folder)
    lr_ops.example_rejects(ex).write.mode("overwrite").parquet(f"{out}/rejects")
    pos = lr_ops.drawn_positions(ex, 0, steps * batch)
    state = lr_ops.train_sync(pos, ex, steps, batch, store=StepStore(spark, f"{out}/state"))
    state.changes.write.mode("overwrite").parquet(f"{out}/weights")
    return spark.read.parquet(f"{out}/weights")


def sgd_resume_from_snapshot(spark: SparkSession, folder: str, first_step: int = 10, steps: int = 10,
                             batch: int = 1, out_dir: str | None = None) -> DataFrame:
    """Continue synchronous training from the saved snapshot up to step ``first_step + steps``.

    Each snapshot is a whole model saved under its step number in ``<out>/snapshot``. A run starts
    from the latest one, or from the ``model_weights`` table at ``first_step``; one that has nothing
    left to do returns the latest snapshot unchanged.
    """
    out = out_dir or job_dir(spark, "sgd-resume")
    snapshots = StepStore(spark, f"{out}/snapshot")
    saved = snapshots.latest_step()
    start, end = first_step if saved is None else saved, first_step + steps
    base = _snapshot(spark, folder) if saved is None else snapshots.load(saved)
    if saved is not None and saved >= end:
        return base
    ex = _examples(spark, folder)
    pos = lr_ops.drawn_positions(ex, start * batch, end * batch)
    state = lr_ops.train_sync(pos, ex, end - start, batch, base=base, first_step=start,
                              store=StepStore(spark, f"{out}/state-from-{start}"))
    return snapshots.save(lr_ops.merge_weights(base, state.changes), end)


def sgd_step_upsert(spark: SparkSession, folder: str, step: int = 0, batch: int = 1,
                    out_dir: str | None = None) -> DataFrame:
    """One synchronous step on the snapshot, merged in: ``(feature, weight, touched)``.

    The merged table (existing features updated, new ones inserted, the rest kept) is written
    to ``<out>/weights``.
    """
    out = out_dir or job_dir(spark, "sgd-upsert")
    base = _snapshot(spark, folder)
    ex = _examples(spark, folder)
    pos = lr_ops.drawn_positions(ex, step * batch, (step + 1) * batch)
    deltas = lr_ops.step_updates(lr_ops.batches(pos, ex, step, 1, batch), base, None)
    touched = lr_ops.apply_deltas(deltas, base, None).withColumn("touched", F.lit(True))
    merged = (base.withColumnRenamed("weight", "_old").join(touched, "feature", "full")
              .select("feature", F.coalesce("weight", "_old").alias("weight"),
                      F.coalesce("touched", F.lit(False)).alias("touched")))
    merged.write.mode("overwrite").parquet(f"{out}/weights")
    return spark.read.parquet(f"{out}/weights")


def _evaluator(spark: SparkSession, folder: str, total: int, start: int, small_every: int, small_n: int,
               full_every: int, full_n: int):
    """Scheduled held-out evaluations over one running, wrapping window of the test file."""
    test = materialize(lr_ops.heldout_positions(_examples(spark, folder)), "test")
    m = test.count()
    points = dict(lr_ops.schedule(total, start, small_every, full_every))
    rows: list[DataFrame] = []
    offset = [0]

    def evaluate(i: int, changes: DataFrame):
        kind = points.get(i)
        if kind is None or m == 0:
            return None
        n = full_n if kind == "full" else small_n
        counts = lr_ops.window_errors(test, m, offset[0], n, None, changes)
        offset[0] += n
        rows.append(counts.select(F.lit(i).cast("bigint").alias("iteration"), F.lit(kind).alias("kind"), "n", "n_errors",
                                  (100.0 * F.col("n_errors") / F.col("n")).alias("error_pct")))
        return None

    return evaluate, rows, sorted(points)


def _curve(spark: SparkSession, rows: list[DataFrame]) -> DataFrame:
    if not rows:
        return spark.createDataFrame([], "iteration bigint, kind string, n bigint, n_errors bigint, error_pct double")
    curve = rows[0]
    for r in rows[1:]:
        curve = curve.unionByName(r)
    return curve


def append_error_logs(curve: DataFrame, folder: str) -> None:
    """Append ``<error_pct> after <iteration>`` lines to ``<folder>/full`` and ``<folder>/small``."""
    line = F.concat(F.col("error_pct").cast("string"), F.lit(" after "), F.col("iteration").cast("string"))
    for kind in ("full", "small"):
        curve.where(F.col("kind") == kind).orderBy("iteration").select(line.alias("value")) \
            .coalesce(1).write.mode("append").text(f"{folder}/{kind}")


def _one_pass(positions: DataFrame, steps: int) -> int:
    """Examples per shard and step with which ``steps`` steps see every example of the largest shard."""
    largest = max((r.m for r in lr_ops.shard_sizes(positions).collect()), default=0)
    return max(1, -(-largest // max(steps, 1)))


def sync_sgd_learning_curve(spark: SparkSession, folder: str, total_steps: int = 31, batch: int | None = None,
                            start: int = 10, small_every: int = 5, small_n: int = 10000,
                            full_every: int = 30, full_n: int = 2000000,
                            out_dir: str | None = None) -> DataFrame:
    """Held-out error of synchronous training on two schedules: ``(iteration, kind, n, n_errors, error_pct)``.

    Update ``i`` (from 0) is followed by a full evaluation when ``i % full_every == 0``, else a
    small one when ``i % small_every == 0``, from ``i = start`` on. Evaluations read the valid
    test rows (by ``rec_no``) in one running sequence that wraps. Without ``batch``, the steps together pass
    once over the largest shard. Appends the error logs under
    ``<out>/errors`` and quarantines invalid examples under ``<out>/rejects``.
    """
    out = out_dir or job_dir(spark, "sync-curve")
    ex = _examples(spark, folder)
    lr_ops.example_rejects(ex).write.mode("overwrite").parquet(f"{out}/rejects")
    evaluate, rows, points = _evaluator(spark, folder, total_steps, start, small_every, small_n, full_every, full_n)
    pos = lr_ops.shard_positions(ex)
    lr_ops.train_sync(pos, ex, total_steps, batch or _one_pass(pos, total_steps), evaluate_after=points, on_step=evaluate)
    curve = materialize(_curve(spark, rows), "curve")
    append_error_logs(curve, f"{out}/errors")
    return curve


def local_sgd_rounds(spark: SparkSession, folder: str, rounds: int = 10, local_steps: int = 5,
                     shards: Sequence[Sequence[int]] = SHARD_FILES) -> DataFrame:
    """Local-step training: per round each shard takes ``local_steps`` sequential steps on its own
    copy, then the copies' changes are summed. Weights of every feature in a drawn example.

    ``shards`` lists the record files of each shard; more shards train on more tasks."""
    ex = _examples(spark, folder)
    pos = lr_ops.drawn_positions(ex, 0, rounds * local_steps, shards)
    return lr_ops.train_local(pos, ex, rounds, local_steps).changes


def async_sgd_training(spark: SparkSession, folder: str, rounds: int = 10, local_steps: int = 10,
                       shards: Sequence[Sequence[int]] = SHARD_FILES) -> DataFrame:
    """One worker per shard updating shared weights without waiting for each other.

    Run deterministically as rounds of local steps: within a round a shard sees only its own
    updates (stale reads of the others'), and the rounds' changes are summed into the shared
    weights.
    """
    return local_sgd_rounds(spark, folder, rounds, local_steps, shards)


def local_sgd_learning_curve(spark: SparkSession, folder: str, total_rounds: int = 21, local_steps: int | None = None,
                             start: int = 10, small_every: int = 5, small_n: int = 10000,
                             full_every: int = 20, full_n: int = 2000000,
                             out_dir: str | None = None) -> DataFrame:
    """Held-out error log of local-step training, with the schedules of :func:`sync_sgd_learning_curve`.

    Without ``local_steps``, the rounds together pass once over the largest shard.
    """
    out = out_dir or job_dir(spark, "local-curve")
    evaluate, rows, points = _evaluator(spark, folder, total_rounds, start, small_every, small_n, full_every, full_n)
    ex = _examples(spark, folder)
    pos = lr_ops.shard_positions(ex)
    lr_ops.train_local(pos, ex, total_rounds, local_steps or _one_pass(pos, total_rounds), evaluate_after=points, on_round=evaluate)
    curve = materialize(_curve(spark, rows), "curve")
    append_error_logs(curve, f"{out}/errors")
    return curve


def train_click_model(spark: SparkSession, folder: str, rounds: int = 3, chunk_size: int = 30000,
                      unseen_scale: float = 1e6, out_dir: str | None = None) -> DataFrame:
    """Train a linear click model on files 0-21 and report its held-out error on file 22.

    Chunked AdaGrad with model averaging (see ``train_averaged``). A feature without a row
    weighs 1.0, so a feature never seen in training would vote for a click with full weight.
    Since a prediction is only the sign of the margin, the learned weights are multiplied by
    ``unseen_scale``: the model is unchanged where training saw the features, and unseen ones
    shrink to a relative weight of ``1 / unseen_scale``. Writes the model to ``<out>/weights``
    and ``<out>/heldout`` with the model's and the majority label's held-out error.
    """
    out = out_dir or job_dir(spark, "click-model")
    ex = _examples(spark, folder)
    train = _training(ex)
    weights = lr_ops.train_averaged(train, rounds=rounds, chunk_size=chunk_size)
    weights.select("feature", (F.col("weight") * F.lit(unseen_scale)).alias("weight")) \
        .write.mode("overwrite").parquet(f"{out}/weights")
    model = spark.read.parquet(f"{out}/weights")
    clicks = train.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    majority = 1 if clicks[0] * 2 > clicks[1] else -1
    test = lr_ops.valid_examples(ex.where(F.col("file_no") == TEST_FILE))
    scored = lr_ops.predictions(lr_ops.margins(test, ["file_no", "rec_no"], model))
    report = scored.agg(F.count("*").alias("n"), F.count_if("is_error").alias("n_errors"),
                        F.try_divide(100.0 * F.count_if("is_error"), F.count("*")).alias("error_pct"),
                        F.try_divide(100.0 * F.count_if(F.col("label") != majority), F.count("*"))
                        .alias("majority_error_pct"))
    report.write.mode("overwrite").parquet(f"{out}/heldout")
    return model
