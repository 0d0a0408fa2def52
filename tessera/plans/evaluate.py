"""Jobs that judge click models: day-by-day backtests and ranking quality on the test file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.learn import TEST_FILE
from tessera.operators.calibration import calibration_steps
from tessera.operators.click_history import predict_from_history, ranking_quality
from tessera.operators.interactions import pair_interactions
from tessera.operators.learn import margins, valid_examples
from tessera.plans.learn import _VALID_SQL
from tessera.session import job_dir, materialize
from tessera.sources.tables import click_examples, model_weights

HELDOUT_RANKING_QUALITY_SQL = f"""
WITH {_VALID_SQL},
t AS (SELECT rec_no, label, CAST(len(index) AS BIGINT) AS k, index, value FROM ex WHERE file_no = {TEST_FILE}),
p AS (SELECT rec_no, unnest(index) AS feature, CAST(unnest(value) AS DOUBLE) AS x FROM t),
m AS (SELECT p.rec_no, sum(coalesce(mw.weight, 1.0) * p.x) AS margin FROM p LEFT JOIN mw ON p.feature = mw.feature GROUP BY p.rec_no),
s AS (SELECT t.label, coalesce(m.margin, 0) AS margin, round(coalesce(m.margin, 0), 9) AS r FROM t LEFT JOIN m ON t.rec_no = m.rec_no)
SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_clicks,
       (SELECT avg(CASE WHEN a.r > b.r THEN 1.0 WHEN a.r = b.r THEN 0.5 ELSE 0 END) FROM s a, s b WHERE a.label = 1 AND b.label = -1) AS auc,
       avg(greatest(-label * margin, 0) + ln(1 + exp(-abs(margin)))) AS log_loss, avg(1 / (1 + exp(-margin))) AS mean_probability
FROM s
"""


def day_ahead_click_predictions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The chance of a click for every valid example, known from earlier files only: ``(file_no, rec_no, probability)``.

    The first file has nothing before it and is left out. Writes each file's log loss to
    ``<out>/log_loss``.
    """
    out = out_dir or job_dir(spark, "day-ahead")
    predicted = materialize(predict_from_history(valid_examples(click_examples(spark, folder))).where(F.col("file_no") > 0), "day-ahead")
    surprise = -F.log(F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability")))
    predicted.groupBy("file_no").agg(F.count("*").alias("n"), F.avg(surprise).alias("log_loss")) \
        .write.mode("overwrite").parquet(f"{out}/log_loss")
    return predicted.select("file_no", "rec_no", "probability")


def heldout_ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How well the saved model ranks the test file's clicks, and how good its probabilities are."""
    test = valid_examples(click_examples(spark, folder).where(F.col("file_no") == TEST_FILE))
    weights = model_weights(spark, folder)
    return ranking_quality(materialize(margins(test, ["file_no", "rec_no"], weights), "test-margins"))


def calibrate_click_model(spark: SparkSession, folder: str) -> DataFrame:
    """Click probabilities for the saved model's margins, learned on the training files and checked on the test file.

    Returns the steps of :func:`tessera.operators.calibration.calibration_steps`: an example with a margin of at least
    ``min_margin``, and below the next one, clicks with ``probability``.
    """
    examples = valid_examples(click_examples(spark, folder)).where(F.col("file_no").between(0, TEST_FILE))
    scored = margins(examples, ["file_no", "rec_no"], model_weights(spark, folder))
    return calibration_steps(scored.select("margin", "label", (F.col("file_no") == TEST_FILE).alias("is_test")))


def feature_pair_interactions_sql(one_in: int = 100) -> str:
    return f"""
WITH {_VALID_SQL},
t AS (SELECT file_no, rec_no, label = 1 AS click, list_distinct(index) AS ids FROM ex WHERE file_no < {TEST_FILE}),
f AS (SELECT file_no, rec_no, click, unnest(ids) AS feature FROM t),
one AS (SELECT feature, count(*) AS n, count(*) FILTER (WHERE click) AS c FROM f GROUP BY feature),
two AS (SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n, count(*) FILTER (WHERE a.click) AS c
        FROM f a JOIN f b ON a.file_no = b.file_no AND a.rec_no = b.rec_no AND a.feature < b.feature GROUP BY ALL),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE click) AS c FROM t),
k AS (SELECT feature_a, feature_b, two.n, two.c AS c11, two.n - two.c AS u11, a.c - two.c AS c10, a.n - a.c - two.n + two.c AS u10,
             b.c - two.c AS c01, b.n - b.c - two.n + two.c AS u01, s.c - a.c - b.c + two.c AS c00,
             s.n - s.c - a.n + a.c - b.n + b.c + two.n - two.c AS u00
      FROM two JOIN one a ON a.feature = feature_a JOIN one b ON b.feature = feature_b, s WHERE two.n * {one_in} >= s.n)
SELECT feature_a, feature_b, CAST(n AS BIGINT) AS n_both, c11 / n AS click_rate,
       CASE WHEN least(c11, u11, c10, u10, c01, u01, c00, u00) > 0 THEN (c11 / u11) * (c00 / u00) / ((c10 / u10) * (c01 / u01)) END AS odds_ratio
FROM k
"""


def feature_pair_interactions(spark: SparkSession, folder: str, one_in: int = 100) -> DataFrame:
    """Feature pairs of the training files with their click rate and how far it departs from two separate effects."""
    examples = valid_examples(click_examples(spark, folder).where(F.col("file_no").between(0, TEST_FILE - 1)))
    return pair_interactions(examples, one_in)
