"""Filling missing measures from the other measures of the same row, by linear least squares.

A measure is missing when NULL, NaN or below zero, and usable when it is not missing and within its limit. All fits come
from one aggregate over the rows whose measures are all usable: their number, means and products of deviations. Each set
of usable measures then has its own regression for every missing one, solved on the driver from that small matrix and
applied as an expression of literals, so filling is a projection.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.measures import needs_repair
from tabcluster.operators.clean import MissingFillValue


def _usable(c: str, limit: float) -> Column:
    return F.coalesce(~needs_repair(c) & (F.col(c) <= limit), F.lit(False))


def _moments(df: DataFrame, limits: Mapping[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """Means and covariances of the rows whose measures are all usable."""
    cols = list(limits)
    base = df.where(reduce(lambda a, b: a & b, [_usable(c, limit) for c, limit in limits.items()]))
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    row = base.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs],
    ).first()
    if row["m0"] is None:
        raise MissingFillValue("no row has a usable value in each of: " + ", ".join(cols))
    covariance = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        covariance[i, j] = covariance[j, i] = row[f"c{i}_{j}"]
    return np.array([row[f"m{i}"] for i in range(len(cols))]), covariance


def _slopes(covariance: np.ndarray, target: int, known: tuple[int, ...]) -> np.ndarray:
    """The least-squares slopes of ``target`` on ``known``; measures that repeat others share their slopes.

    The matrix is brought to unit variances first, so that measures on unlike scales count alike.
    """
    own = list(known)
    spread = np.sqrt(np.diag(covariance)[own])
    spread[spread == 0] = 1.0
    unit = covariance[np.ix_(own, own)] / np.outer(spread, spread)
    return np.linalg.pinv(unit, rcond=1e-10, hermitian=True) @ (covariance[own, target] / spread) / spread


def fill_by_regression(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """``df`` with every missing cell of the measures in ``limits`` estimated from the usable measures of its row.

    A row without any takes the means. Estimates are kept between 0 and the measure's limit; cells that are not missing
    stay unchanged, also those beyond their limit. Raises :class:`MissingFillValue` when no row has all measures usable.
    There is one expression for each set of usable measures, so ``limits`` should name a few measures only.
    """
    cols = list(limits)
    means, covariance = _moments(df, limits)
    pattern = reduce(lambda a, b: a + b, [F.when(_usable(c, limits[c]), 1 << i).otherwise(0) for i, c in enumerate(cols)])

    def estimate(target: int) -> Column:
        others = [i for i in range(len(cols)) if i != target]
        out = F.when(F.col("__usable") == 0, F.lit(float(means[target])))
        for count in range(1, len(cols)):
            for known in combinations(others, count):
                slopes = _slopes(covariance, target, known)
                value = F.lit(float(means[target] - slopes @ means[list(known)]))
                for i, slope in zip(known, slopes, strict=True):
                    value = value + F.lit(float(slope)) * F.col(cols[i])
                out = out.when(F.col("__usable") == sum(1 << i for i in known), value)
        return F.least(F.greatest(out, F.lit(0.0)), F.lit(float(limits[cols[target]])))

    filled = {c: F.when(needs_repair(c), estimate(i)).otherwise(F.col(c)) for i, c in enumerate(cols)}
    return df.withColumn("__usable", pattern).withColumns(filled).drop("__usable")
