"""Nearest-center assignment as native expressions.

Distances are squared Euclidean, summed feature by feature in the model's feature order, and the nearest
center is the lowest index among exact ties. The centers are literals in the plan, so scoring is a
projection inside whole-stage code generation with no shuffle, join or Python worker.

Small models are unrolled into one arithmetic expression per center. Wide models (many centers times
features) use array higher-order functions instead, to keep the generated code within the JVM's method
size limits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many center coordinates, distances are computed with array functions instead of unrolled.
UNROLL_LIMIT = 512


def model_inputs(cols: Sequence[str], scale: Sequence[float] | None) -> list[Column]:
    """The feature columns in model space: divided by the per-feature scale when there is one."""
    if scale is None:
        return [F.col(c) for c in cols]
    return [F.col(c) / F.lit(float(s)) for c, s in zip(cols, scale, strict=True)]


def _squared(diff: Column) -> Column:
    return diff * diff


def squared_distances(xs: Sequence[Column], centers: Sequence[Sequence[float]]) -> list[Column]:
    """One squared-distance expression per center."""
    out = []
    for center in centers:
        terms = [_squared(x - F.lit(float(c))) for x, c in zip(xs, center, strict=True)]
        out.append(reduce(lambda a, b: a + b, terms))
    return out


def _argmin(dists: Sequence[Column]) -> tuple[Column, Column]:
    """(index of the smallest distance, smallest distance); the lowest index wins exact ties.

    ``least`` over (distance, index) structs compares distances first and indexes second, so each distance
    expression appears once in the plan and ties resolve to the lowest index.
    """
    if len(dists) == 1:
        return F.lit(0), dists[0]
    best = F.least(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(dists)])
    return best["i"], best["d"]


def _array_nearest(xs: Sequence[Column], centers: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    point = F.array(*xs)
    centers_lit = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    dists = F.transform(
        centers_lit,
        lambda c: F.aggregate(
            F.zip_with(point, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
        ),
    )
    best = F.array_min(dists)
    return (F.array_position(dists, best) - 1).cast("int"), best


def nearest(
    cols: Sequence[str], centers: Sequence[Sequence[float]], scale: Sequence[float] | None = None
) -> tuple[Column, Column]:
    """(zero-based index of the nearest center as INT, its squared distance) for the row's features.

    A row with a NULL or NaN feature has no nearest center and fails the job, whatever the size of the model.
    """
    if not centers:
        raise ValueError("a model needs at least one center")
    xs = model_inputs(cols, scale)
    if len(centers) * len(cols) > UNROLL_LIMIT:
        index, best = _array_nearest(xs, centers)
    else:
        index, best = _argmin(squared_distances(xs, centers))
    known = reduce(lambda a, b: a & b, [x.isNotNull() & ~F.isnan(x) for x in xs])
    missing = F.raise_error(F.lit("a feature to score is NULL or NaN"))
    return F.when(known, index.cast("int")).otherwise(missing.cast("int")), F.when(known, best).otherwise(missing.cast("double"))
