"""Calibrated click probabilities against the definition of isotonic regression, on examples made for the tests."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from tessera.operators.calibration import calibration_steps
from tessera.plans import evaluate


def expected(rows: list[tuple[float, int, bool]]) -> list[tuple]:
    """The best rising fit at a margin is the greatest, over starts up to it, of the least mean over ends from it on."""
    margins = sorted({m for m, _, test in rows if not test})
    click = {m: [y == 1 for a, y, test in rows if a == m and not test] for m in margins}
    fit = {}
    for i, m in enumerate(margins):
        means = []
        for a in range(i + 1):
            ends = []
            for b in range(i, len(margins)):
                pooled = [y for k in margins[a:b + 1] for y in click[k]]
                ends.append(Fraction(sum(pooled), len(pooled)))
            means.append(min(ends))
        fit[m] = max(means)
    steps = []
    for k, p in enumerate(sorted(set(fit.values())), 1):
        inside = [m for m in margins if fit[m] == p]
        pooled = [y for m in inside for y in click[m]]
        steps.append([k, inside[0], len(pooled), sum(pooled), float(p), 0, 0])
    for m, y, test in rows:
        if test and steps:
            step = [s for s in steps if s[1] <= m][-1:] or steps[:1]
            step[0][5] += 1
            step[0][6] += y == 1
    return [tuple(s) for s in steps]


@pytest.mark.parametrize("seed", range(6))
def test_equals_the_definition(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(60):
        m = rng.randrange(-15, 15) / 4
        rows.append((m, 1 if rng.random() < 0.5 + m / 10 else -1, rng.random() < 0.3))
    df = spark.createDataFrame(rows, "margin double, label int, is_test boolean").repartition(5)
    assert sorted(map(tuple, calibration_steps(df).collect())) == expected(rows)


def test_odd_inputs(spark):
    def steps(rows):
        return list(map(tuple, calibration_steps(spark.createDataFrame(rows, "margin double, label int, is_test boolean")).collect()))

    assert steps([]) == [] and steps([(1.0, 1, True)]) == []
    assert steps([(-5.0, 1, True), (0.0, 1, False), (-0.0, -1, False), (9.0, -1, True)]) == [(1, 0.0, 2, 1, 0.5, 2, 1)]


def test_every_example_counts_once(spark, folder):
    found = evaluate.calibrate_click_model(spark, folder).orderBy("step").collect()
    quality = evaluate.heldout_ranking_quality(spark, folder).first()
    assert (sum(r.n_test for r in found), sum(r.n_test_clicks for r in found)) == (quality.n, quality.n_clicks)
    assert all(a.probability < b.probability and a.min_margin < b.min_margin for a, b in zip(found, found[1:]))
