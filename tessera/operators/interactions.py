"""Feature pairs whose joint effect on clicks differs from the sum of their single effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_interactions(examples: DataFrame, one_in: int = 100) -> DataFrame:
    """``feature_a, feature_b, n_both, click_rate, odds_ratio`` of the pairs that one in ``one_in`` examples have.

    ``odds_ratio`` compares the odds of a click with both features and with neither to those with only one; 1
    means that the effects add up in a logistic model. It is null where one of the four groups has no click or
    nothing but clicks. A pair is at most as frequent as its rarer feature, so only pairs of frequent features are
    formed. There are at most ``one_in`` times as many of those as an example has features on average.
    """
    total = examples.agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("clicks")).first()
    click = (F.col("label") == 1).alias("click")
    single = (examples.select(click, F.explode(F.array_distinct("index")).alias("feature")).groupBy("feature")
              .agg(F.count("*").alias("n"), F.count_if("click").alias("clicks")).where(F.col("n") * one_in >= total.n))
    known = single.collect()
    frequent = F.array_sort(F.filter(F.array_distinct("index"), lambda x: x.isin([r.feature for r in known])))
    pairs = F.flatten(F.transform("ids", lambda a, i: F.transform(
        F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(a.alias("feature_a"), b.alias("feature_b")))))
    both = (examples.select(click, frequent.alias("ids")).select("click", F.inline(pairs)).groupBy("feature_a", "feature_b")
            .agg(F.count("*").alias("n"), F.count_if("click").alias("clicks")).where(F.col("n") * one_in >= total.n))
    alone = examples.sparkSession.createDataFrame([tuple(r) for r in known], single.schema)
    joined = both
    for side in "ab":
        joined = joined.join(F.broadcast(alone.toDF(f"feature_{side}", f"n_{side}", f"clicks_{side}")), f"feature_{side}")

    def odds(n, clicks):
        """Clicked by unclicked examples, null unless there are both."""
        return F.when((clicks > 0) & (n > clicks), clicks / (n - clicks))

    n, c = F.col("n"), F.col("clicks")
    n_a, c_a, n_b, c_b = (F.col(name) for name in ("n_a", "clicks_a", "n_b", "clicks_b"))
    neither = odds(total.n - n_a - n_b + n, total.clicks - c_a - c_b + c)
    return joined.select("feature_a", "feature_b", n.alias("n_both"), (c / n).alias("click_rate"),
                         (odds(n, c) * neither / (odds(n_a - n, c_a - c) * odds(n_b - n, c_b - c))).alias("odds_ratio"))
