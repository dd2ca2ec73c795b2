"""Cleaning: invalid measures become NULL, then missing ones take a fill value.

The fill value of a feature is the mean of its valid values (not NULL, not NaN, not below zero) in the
batch being cleaned; ``+Infinity`` is valid and makes the mean infinite. NULL and NaN cells take it and
every other cell is unchanged, so cleaning twice changes nothing.

Global means are one aggregate with partial aggregation before the exchange, and only the per-feature means
reach the driver, where they become literals of the fill projection. Per-batch means are an aggregate with
one row per batch, joined back on the batch key; adaptive execution broadcasts it when it is small and
splits skewed batches when it is not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.measures import null_if_negative, valid_or_null
from tabcluster.schemas import FEATURES, ID


class MissingFillValue(ValueError):
    """A feature has no valid value to fill from."""


def negative_to_null(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Turns every cell below zero into NULL; keeps rows, zeros, negative zero, NaN and NULL."""
    return df.withColumns({c: null_if_negative(c) for c in cols})


def impute_fit(df: DataFrame, cols: Sequence[str] = FEATURES) -> dict[str, float]:
    """The fill value of each feature: the mean of its valid cells over all rows.

    Cells below zero count as missing here too, so the result is the same before or after
    :func:`negative_to_null`. Raises :class:`MissingFillValue` when a feature has no valid cell.
    """
    row = df.agg(*[F.avg(valid_or_null(c)).alias(c) for c in cols]).first()
    means = {c: row[c] for c in cols}
    empty = [c for c, m in means.items() if m is None]
    if empty:
        raise MissingFillValue(f"no valid value to fill from in: {', '.join(empty)}")
    return means


def fit_means_frame(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """The fill values as a lazy one-row DataFrame; evaluating it fails when a feature has no valid cell."""
    means = df.agg(*[F.avg(valid_or_null(c)).alias(c) for c in cols])
    return means.select(
        *[
            F.when(F.col(c).isNull(), F.raise_error(F.lit(f"no valid value to fill {c} from"))).otherwise(F.col(c)).alias(c)
            for c in cols
        ]
    )


def _fill(c: str, mean: Column, dtype: str) -> Column:
    kept = F.when(~F.isnan(F.col(c)), F.col(c))
    return F.coalesce(kept, mean).cast(dtype)


def impute_apply(df: DataFrame, means: Mapping[str, float]) -> DataFrame:
    """Fills NULL and NaN cells of each column in ``means`` with its mean, keeping the column's type.

    An integer column stays integer, so its fill value is truncated toward zero.
    """
    types = dict(df.dtypes)
    return df.withColumns({c: _fill(c, F.lit(float(m)), types[c]) for c, m in means.items()})


def clean_measures(df: DataFrame, cols: Sequence[str] = FEATURES) -> tuple[DataFrame, dict[str, float]]:
    """Nulls negatives and fills missing cells from the means of ``df`` itself. Returns (clean rows, means)."""
    nulled = negative_to_null(df, cols)
    means = impute_fit(nulled, cols)
    return impute_apply(nulled, means), means


def select_features(df: DataFrame, cols: Sequence[str] = FEATURES, id_col: str = ID) -> DataFrame:
    """Keeps the id and the features, in that order; the id is required."""
    if id_col not in df.columns:
        raise ValueError(f"the mart needs an {id_col!r} column")
    return df.select(id_col, *cols)


def build_mart(df: DataFrame, cols: Sequence[str] = FEATURES, id_col: str = ID) -> DataFrame:
    """The clean feature table: id then the features, one row per input row."""
    clean, _ = clean_measures(df, cols)
    return select_features(clean, cols, id_col)


def group_fill_column(c: str) -> str:
    """Name of the column holding a group's fill value for feature ``c`` after :func:`join_group_means`."""
    return f"__fill_{c}"


def group_means(df: DataFrame, by: Sequence[str], cols: Sequence[str] = FEATURES) -> DataFrame:
    """One row per group with the mean of each feature's valid cells (NULL when the group has none)."""
    return df.groupBy(*by).agg(*[F.avg(valid_or_null(c)).alias(group_fill_column(c)) for c in cols])


def join_group_means(df: DataFrame, source: DataFrame, by: Sequence[str], cols: Sequence[str] = FEATURES) -> DataFrame:
    """Adds each row's group fill values, computed over all rows of ``source``; keys match NULL to NULL.

    The means table has one row per group. Adaptive execution broadcasts it when its measured size is
    small, and otherwise plans a shuffle join that splits skewed groups of ``df``.
    """
    means = group_means(source, by, cols).withColumnsRenamed({b: f"__key_{b}" for b in by})
    cond = [F.col(b).eqNullSafe(F.col(f"__key_{b}")) for b in by]
    return df.join(means, on=cond, how="inner").drop(*[f"__key_{b}" for b in by])


def fill_missing(c: str, fill: Column) -> Column:
    """The cell unless it is NULL or NaN, else ``fill``; a NULL fill value fails the job."""
    guarded = F.when(fill.isNull(), F.raise_error(F.lit(f"no valid value to fill {c} from"))).otherwise(fill)
    return F.coalesce(F.when(~F.isnan(F.col(c)), F.col(c)), guarded.cast("double"))


def clean_by_group(df: DataFrame, by: Sequence[str], cols: Sequence[str] = FEATURES) -> DataFrame:
    """Cleans each group on its own: negatives become NULL and missing cells take the group's mean.

    A group where a feature has no valid value fails the job when its rows are produced.
    """
    joined = join_group_means(negative_to_null(df, cols), df, by, cols)
    filled = joined.withColumns({c: fill_missing(c, F.col(group_fill_column(c))) for c in cols})
    return filled.drop(*[group_fill_column(c) for c in cols])
