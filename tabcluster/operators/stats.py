"""Column statistics over the measures, each computed in a single aggregate pass.

Per-feature results are computed as one wide aggregate (partial aggregation on every map task, one small
row to the final stage) and then turned into one row per feature with ``inline``, so five features never
mean five scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.measures import valid_or_null
from tabcluster.schemas import FEATURES

INF = float("inf")


def _rows_per_feature(wide: DataFrame, cols: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turns a one-row aggregate with columns ``{feature}__{field}`` into one row per feature."""
    structs = [
        F.struct(F.lit(c).alias("feature"), *[F.col(f"{c}__{f}").alias(f) for f in fields])
        for c in cols
    ]
    out = wide.select(F.inline(F.array(*structs)))
    return out.select("feature", *[F.col(f).cast(t).alias(f) for f, t in fields.items()])


def missing_value_report(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: NULL, NaN, negative, sentinel (-1), zero and valid cell counts, and the fill value."""
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [
            F.count(F.when(x.isNull(), 1)).alias(f"{c}__null_cells"),
            F.count(F.when(F.isnan(x), 1)).alias(f"{c}__nan_cells"),
            F.count(F.when(x < 0, 1)).alias(f"{c}__negative_cells"),
            F.count(F.when(x == -1, 1)).alias(f"{c}__sentinel_cells"),
            F.count(F.when(x == 0, 1)).alias(f"{c}__zero_cells"),
            F.count(valid_or_null(c)).alias(f"{c}__valid_cells"),
            F.avg(valid_or_null(c)).alias(f"{c}__fill_value"),
        ]
    fields = {
        "null_cells": "bigint",
        "nan_cells": "bigint",
        "negative_cells": "bigint",
        "sentinel_cells": "bigint",
        "zero_cells": "bigint",
        "valid_cells": "bigint",
        "fill_value": "double",
    }
    return _rows_per_feature(df.agg(*aggs), cols, fields)


def _whole(x: Column) -> Column:
    """The largest whole number up to ``x`` as DOUBLE; from 2**53 on, every double is whole."""
    return F.when(F.abs(x) < float(2**53), F.floor(x).cast("double")).otherwise(x)


def histogram(df: DataFrame, widths: dict[str, float]) -> DataFrame:
    """Rows per feature and fixed-width bin; infinite values share one bin with ``bin_start`` NULL.

    Each finite value v falls in the bin starting at ``floor(v / width) * width``; negative zero lands in
    bin 0. One pass: each row is exploded into one (feature, bin) pair per feature and counted.
    """
    pairs = []
    for c, w in widths.items():
        x = F.col(c)
        start = F.when(x.isin(INF, -INF), F.lit(None)).otherwise(_whole(x / F.lit(float(w))) * F.lit(float(w)) + F.lit(0.0))
        pairs.append(F.struct(F.lit(c).alias("feature"), start.alias("bin_start")))
    return (
        df.select(F.inline(F.array(*pairs)))
        .groupBy("feature", "bin_start")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def approx_quantiles(df: DataFrame, qs: Sequence[float], cols: Sequence[str] = FEATURES, accuracy: int = 10_000) -> DataFrame:
    """Per feature and q, a value whose rank is within ``n / accuracy`` of ``ceil(q n)``; one pass of sketches."""
    wide = df.agg(*[F.percentile_approx(c, list(qs), accuracy).alias(c) for c in cols])
    rows = [
        F.struct(F.lit(c).alias("feature"), F.lit(float(q)).alias("q"), F.col(c)[i].alias("value"))
        for c in cols
        for i, q in enumerate(qs)
    ]
    return wide.select(F.inline(F.array(*rows))).select("feature", "q", F.col("value").cast("double"))


def _pearson(a: str, b: str) -> list[Column]:
    """Aggregates from which the Pearson correlation of ``a`` and ``b`` follows, with its NULL cases."""
    return [
        F.covar_samp(a, b).alias(f"{a}__{b}__cov"),
        F.var_samp(a).alias(f"{a}__{b}__va"),
        F.var_samp(b).alias(f"{a}__{b}__vb"),
        F.max(F.abs(F.col(a))).alias(f"{a}__{b}__ma"),
        F.max(F.abs(F.col(b))).alias(f"{a}__{b}__mb"),
    ]


def correlations(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Pearson correlation of every unordered pair of different features, in feature order.

    NULL when either feature has zero variance or an infinite value (where the formula has no finite value).
    All pairs come from one aggregate pass.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    wide = df.agg(*[agg for a, b in pairs for agg in _pearson(a, b)])
    rows = []
    for a, b in pairs:
        cov, va, vb = (F.col(f"{a}__{b}__{s}") for s in ("cov", "va", "vb"))
        finite = (F.col(f"{a}__{b}__ma") < INF) & (F.col(f"{a}__{b}__mb") < INF)
        ok = finite & (va > 0) & (vb > 0) & ~F.isnan(va) & ~F.isnan(vb)
        corr = F.when(ok, cov / F.sqrt(va * vb))
        rows.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), corr.alias("correlation")))
    return wide.select(F.inline(F.array(*rows)))


def sample_stddevs(df: DataFrame, cols: Sequence[str] = FEATURES) -> dict[str, float]:
    """Sample standard deviation of each column over all rows (0 for a single row or a constant column)."""
    row = df.agg(*[F.stddev_samp(c).alias(c) for c in cols]).first()
    return {c: (row[c] if row[c] is not None and row[c] == row[c] else 0.0) for c in cols}


def scale_by(df: DataFrame, scale: dict[str, float]) -> DataFrame:
    """Divides each column by its scale; a zero scale gives 0, as in MLlib's StandardScaler."""
    return df.withColumns(
        {c: (F.col(c) / F.lit(float(s))) if s != 0 else F.lit(0.0) for c, s in scale.items()}
    )
