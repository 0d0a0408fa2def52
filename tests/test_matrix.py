"""Matrix jobs: the 4 x 4 worked matrix, uneven blocks, SQL statements and round trips."""

from __future__ import annotations

import numpy as np
import pytest
from tessera.operators.singular_values import singular_values


@pytest.fixture()
def a4(spark):
    return spark.createDataFrame([(i, j, float(4 * i + j + 1)) for i in range(4) for j in range(4)],
                                 "i bigint, j bigint, v double")


@pytest.mark.parametrize("values", [[9, 9, 9, 5, 5, 0.01, 0.001], [3.0], [4, 4, 4, 4, 4, 4, 4, 3.999], [1000, 1, 1]])
def test_singular_values_with_repeats_and_fewer_than_asked(spark, values):
    rng = np.random.default_rng(7)
    left, right = (np.linalg.qr(rng.standard_normal((40, len(values))))[0] for _ in range(2))
    full = left @ np.diag(values) @ right.T
    cells = [(i, j * 200, float(full[i, j])) for i in range(40) for j in range(40)]  # columns over several blocks
    got = singular_values(spark.createDataFrame(cells + cells[:5] + [(50, 3, None)], "i bigint, j bigint, v double"), 6)
    assert got == pytest.approx(sorted(values, reverse=True)[:6], rel=1e-3)


def test_singular_values_of_nothing(spark):
    assert singular_values(spark.createDataFrame([(1, 2, None), (3, 3, 0.0)], "i bigint, j bigint, v double"), 5) == []
