"""Click predictions from what was known the day before, and measures of how good predictions are.

The model is a table of counts: how often each feature was seen, and clicked, on all earlier days. A day adds
to the counts only after its own examples are predicted. Nothing is retrained, so one pass over the
examples predicts every day at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.learn import sigmoid
from tessera.operators.ranking import running_sums
from tessera.session import materialize, ship_package

#: Weight, in examples, of the overall click rate in the rate of a feature.
PRIOR = 50.0
#: Scores are counted in steps of this size to fit the daily correction.
SCORE_STEP, SCORE_LIMIT = 0.01, 60.0


def _magnitude(x: Column) -> Column:
    """The power of two below a positive value, so that a feature has one rate per size of its value."""
    power = F.greatest(F.least(F.floor(F.log2(F.when((x > 0) & ~F.isnan(x) & (x < 1e38), x))), F.lit(50)), F.lit(-50))
    return F.coalesce(power, F.lit(-99)).cast("int")


def _log_odds(share: Column | float) -> Column:
    return F.log(share / (1 - share))


def earlier_rates(examples: DataFrame) -> DataFrame:
    """``(file_no, rate)``: the share of clicks in all earlier files, with half a click in one example added."""
    files = examples.groupBy("file_no").agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("c"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    known = [F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("c", "n")]
    return files.select("file_no", ((known[0] + 0.5) / (known[1] + 1)).alias("rate"))


def _add_evidence(examples: pa.Table, known: pa.Table) -> pa.Table:
    """The summed evidence of every example's features; a feature without a row in ``known`` adds nothing."""
    index, size = examples.column("index").combine_chunks(), examples.column("size").combine_chunks()
    row = np.repeat(np.arange(len(index)), index.value_lengths().to_numpy())
    wanted = index.flatten().to_numpy() * 256 + size.flatten().to_numpy()
    keys = known.column("feature").to_numpy() * 256 + known.column("magnitude").to_numpy()
    order = np.argsort(keys)
    keys = np.append(keys[order], np.iinfo(np.int64).max)
    evidence = np.append(known.column("evidence").to_numpy()[order], 0.0)
    at = np.searchsorted(keys, wanted)
    score = np.bincount(row, np.where(keys[at] == wanted, evidence[at], 0.0), len(index))
    return examples.select(["file_no", "rec_no", "label"]).append_column("score", pa.array(score, pa.float64()))


def history_scores(examples: DataFrame, rates: DataFrame, part_size: int = 300_000) -> DataFrame:
    """``(file_no, rec_no, label, rate, score)``: what an example's features say beyond the overall rate.

    Every feature adds the log odds of its clicks in earlier files, less those of all examples there. Each file is
    dealt into parts. Examples travel whole, and each part gets the log odds of a feature once.
    """
    ship_package(examples.sparkSession)
    parts = max(1, -(-examples.count() // part_size))
    sized = materialize(examples.select(
        "file_no", F.pmod(F.xxhash64("rec_no"), F.lit(parts)).alias("part"), "rec_no", "label", "index",
        F.transform("value", lambda x: _magnitude(x.cast("double"))).alias("size")).repartition("file_no", "part"), "sized-examples")
    seen = materialize(sized.select("file_no", "part", "label", F.inline(F.arrays_zip(F.col("index").alias("feature"), "size")))
                       .groupBy("file_no", "part", "feature", "size")
                       .agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("c")), "seen-features")
    daily = seen.groupBy("feature", "size", "file_no").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
    before = Window.partitionBy("feature", "size").orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    n, c = (F.coalesce(F.sum(x).over(before), F.lit(0)) for x in ("n", "c"))
    rate = F.col("rate")
    odds = F.log((F.col("c_before") + PRIOR * rate) / (F.col("n_before") - F.col("c_before") + PRIOR * (1 - rate)))
    known = (daily.select("feature", "size", "file_no", n.alias("n_before"), c.alias("c_before")).where(F.col("n_before") > 0)
             .join(F.broadcast(rates), "file_no").select("feature", "size", "file_no", (odds - _log_odds(rate)).alias("evidence")))
    sent = seen.select("feature", "size", "file_no", "part").join(known, ["feature", "size", "file_no"]) \
        .toDF("feature", "magnitude", "day", "of", "evidence")
    summed = (sized.groupBy("file_no", "part").cogroup(sent.groupBy("day", "of"))
              .applyInArrow(_add_evidence, "file_no int, rec_no bigint, label bigint, score double")
              .groupBy("file_no", "rec_no", "label").agg(F.sum("score").alias("score")))
    return summed.join(F.broadcast(rates), "file_no")


def daily_corrections(scores: DataFrame) -> list[tuple[int, float, float]]:
    """``(file_no, shift, slope)`` to turn scores into log odds, fitted on the scores of earlier files.

    Features repeat each other, so their sum overstates what they know. The fit needs only how many examples, and
    clicks, have each rounded score: a table whose size depends on the number of files alone.
    """
    step = F.round(F.greatest(F.least("score", F.lit(SCORE_LIMIT)), F.lit(-SCORE_LIMIT)) / SCORE_STEP).cast("int")
    counted = scores.groupBy("file_no", "rate", step.alias("step")).agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("c")).toPandas().sort_values(["file_no", "step"])
    found = []
    for file_no in sorted(counted["file_no"].unique()):
        past = counted[counted["file_no"] < file_no]
        x = np.column_stack([np.ones(len(past)), past["step"] * SCORE_STEP])
        base = np.log(past["rate"] / (1 - past["rate"])).to_numpy()
        n, c = past["n"].to_numpy(), past["c"].to_numpy()
        usual = np.array([0.0, 0.3])
        fitted = usual.copy()
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(base + x @ fitted, -30, 30)))
            slope = x.T @ (c - n * chance) - (fitted - usual)
            fitted = fitted + np.linalg.solve((x * (n * chance * (1 - chance))[:, None]).T @ x + np.eye(2), slope)
        found.append((int(file_no), float(fitted[0]), float(fitted[1])))
    return found


def predict_from_history(examples: DataFrame) -> DataFrame:
    """``(file_no, rec_no, label, probability)`` of a click for valid examples, from earlier files alone."""
    rates = materialize(earlier_rates(examples), "click-rates")
    scores = materialize(history_scores(examples, rates), "history-scores")
    corrections = examples.sparkSession.createDataFrame(daily_corrections(scores), "file_no int, shift double, slope double")
    odds = _log_odds(F.col("rate")) + F.col("shift") + F.col("slope") * F.col("score")
    chance = sigmoid(F.greatest(F.least(odds, F.lit(30.0)), F.lit(-30.0)))
    return scores.join(F.broadcast(corrections), "file_no").select("file_no", "rec_no", "label", chance.alias("probability"))


def log_loss(label: Column, margin: Column) -> Column:
    """``ln(1 + exp(-label * margin))``, finite for any finite margin."""
    wrong = -label * margin
    return F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))


def ranking_quality(scored: DataFrame) -> DataFrame:
    """One row for examples ``(label, margin)``: ``n, n_clicks, auc, log_loss, mean_probability``.

    ``auc`` is the share of pairs of a clicked and an unclicked example in which the clicked one has the greater margin,
    equal ones (to 9 decimals) counting half. Running counts over the distinct margins give it without comparing pairs.
    """
    clicked = F.col("label") == 1
    totals = scored.agg(F.count("*").alias("n"), F.count_if(clicked).alias("n_clicks"),
                        F.avg(log_loss(F.col("label"), F.col("margin"))).alias("log_loss"),
                        F.avg(sigmoid(F.col("margin"))).alias("mean_probability"))
    # Adding 0.0 makes the negative zero equal to zero.
    margins = scored.groupBy((F.round("margin", 9) + F.lit(0.0)).alias("margin")).agg(
        F.count_if(clicked).alias("clicks"), F.count_if(~clicked).alias("others"))
    below = running_sums(margins, "margin", ["others"])
    won = below.agg(F.sum(F.col("clicks") * (F.col("others_before") + F.col("others") / 2)).alias("won"))
    pairs = F.col("n_clicks").cast("double") * (F.col("n") - F.col("n_clicks"))
    return totals.crossJoin(F.broadcast(won)).select("n", "n_clicks", F.try_divide("won", pairs).alias("auc"), "log_loss", "mean_probability")
