"""Calibration of click margins: the rising step function of the margin that fits the clicks best.

Neighbouring margins whose click rates fall are pooled until the rates rise. Pooling may start anywhere, so
every range of margins is pooled on its own first; what is left of a range has rising rates, each a
different fraction, which are far fewer than its examples. One last task pools those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

_COLUMNS = ["min_margin", "n", "n_clicks", "n_test", "n_test_clicks"]
_SCHEMA = "min_margin double, n bigint, n_clicks bigint, n_test bigint, n_test_clicks bigint"


def _pool(last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pool rows sorted by margin. Rows with test examples only join the step before them.

    Where nothing is before them they stay a row without examples, which the ``last`` pass adds to the first step.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps: list[list] = []
        for batch in batches:
            for step in zip(*(column.to_pylist() for column in batch.columns)):
                step = list(step)
                if steps and not steps[-1][1] and last and step[1]:
                    ahead = steps.pop()
                    step[3:] = [a + b for a, b in zip(step[3:], ahead[3:])]
                # A step joins the one before it unless its click rate is higher.
                while steps and (not step[1] or (steps[-1][1] and steps[-1][2] * step[1] >= step[2] * steps[-1][1])):
                    before = steps.pop()
                    step = [before[0], *(a + b for a, b in zip(before[1:], step[1:]))]
                    if not step[1]:
                        break
                steps.append(step)
        if steps:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in
                                              zip(zip(*steps), (pa.float64(), *[pa.int64()] * 4))], names=_COLUMNS)
    return run


def calibration_steps(scored: DataFrame) -> DataFrame:
    """``step, min_margin, n, n_clicks, probability, n_test, n_test_clicks``, probabilities ascending.

    ``scored`` holds ``margin``, ``label`` (1 or -1) and ``is_test``. Steps are learned from the other examples; a test
    example counts at the last step that doesn't begin above its margin, or at the first. Without
    examples to learn from there are no steps.
    """
    ship_package(scored.sparkSession)
    click = F.col("label") == 1
    points = scored.groupBy((F.round("margin", 9) + F.lit(0.0)).alias("min_margin")).agg(
        F.count_if(~F.col("is_test")).alias("n"), F.count_if(~F.col("is_test") & click).alias("n_clicks"),
        F.count_if("is_test").alias("n_test"), F.count_if(F.col("is_test") & click).alias("n_test_clicks"))
    ranges = points.orderBy("min_margin").mapInArrow(_pool(last=False), _SCHEMA)
    steps = ranges.repartition(1).sortWithinPartitions("min_margin").mapInArrow(_pool(last=True), _SCHEMA).where("n > 0")
    return steps.select((F.monotonically_increasing_id() + 1).alias("step"), "min_margin", "n", "n_clicks",
                        (F.col("n_clicks") / F.col("n")).alias("probability"), "n_test", "n_test_clicks")
