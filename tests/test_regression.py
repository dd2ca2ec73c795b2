"""Estimating missing measures: against numpy's least squares, and on rows that have no or odd values."""

import os
from math import isnan

import numpy as np
import pytest

from tabcluster.operators.clean import MissingFillValue
from tabcluster.operators.regression import fill_by_regression
from tabcluster.plans.common import product_rows
from tabcluster.schemas import FEATURES, MEASURE_LIMITS


def _missing(v):
    return v is None or isnan(v) or v < 0


def _expected(rows):
    """Every row filled on its own, by numpy's solver over the rows with five usable measures."""
    limits = list(MEASURE_LIMITS.values())
    base = np.array([r for r in rows if all(not _missing(v) and v <= m for v, m in zip(r, limits))])
    for row in rows:
        known = [i for i, v in enumerate(row) if not _missing(v) and v <= limits[i]]
        x = np.column_stack([np.ones(len(base)), base[:, known]])
        own = np.array([1.0, *[row[i] for i in known]])
        yield [
            min(max(float(own @ np.linalg.lstsq(x, base[:, i], rcond=None)[0]), 0.0), limits[i]) if _missing(v) else v
            for i, v in enumerate(row)
        ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimates_equal_least_squares(spark, data_root, folder):
    rows = product_rows(spark, os.path.join(data_root, folder)).select(*FEATURES)
    before = [tuple(r) for r in rows.collect()]
    filled = fill_by_regression(rows, MEASURE_LIMITS)
    after = [tuple(r) for r in filled.collect()]
    assert any(_missing(v) for r in before for v in r)
    np.testing.assert_allclose(np.array(after), np.array(list(_expected(before))), rtol=1e-6, atol=1e-6)
    assert [tuple(r) for r in fill_by_regression(filled, MEASURE_LIMITS).collect()] == after


def test_estimates_are_closer_than_means(spark):
    rng = np.random.default_rng(5)
    fat = rng.uniform(0, 40, 300)
    rows = [(9 * f + 100, float(f), 25.0, 0.0, 5.0) for f in fat.tolist()]  # two measures never vary
    hidden = [(None if i % 10 == 0 else r[0], *r[1:]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(hidden, ", ".join(f"{c} double" for c in FEATURES))
    got = [r[0] for r in fill_by_regression(df, MEASURE_LIMITS).collect()]
    np.testing.assert_allclose(got, [r[0] for r in rows], rtol=1e-9)


def test_no_complete_row_fails(spark):
    df = spark.createDataFrame([(1.0, None, 1.0, 1.0, 1.0), (901.0, 1.0, 1.0, 1.0, 1.0)], ", ".join(f"{c} double" for c in FEATURES))
    with pytest.raises(MissingFillValue):
        fill_by_regression(df, MEASURE_LIMITS)
