"""Reports over scored rows and cleaned measures: cluster profiles, mixes, model fit and distributions.

Every report is grouped aggregation over a projection of the scored rows. Spark combines partial
aggregates on each map task before the exchange, so a brand or category holding a large share of the rows
(one brand holds about a tenth) costs no more than any other group. Shares are computed after the
aggregate, on one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcluster.functions.measures import any_needs_repair
from tabcluster.operators.clean import clean_measures
from tabcluster.operators.cluster import silhouette, within_cluster_cost as model_cost
from tabcluster.operators.stats import approx_quantiles, correlations, histogram
from tabcluster.plans.common import BASE_MODEL, WIDE_MODEL, clean_rows, named_model, product_rows, scored_rows
from tabcluster.plans.duckdb_sql import centers_cte, clean_cte, nearest_expr, score_cte
from tabcluster.schemas import FEATURES

_SCORED = f"{clean_cte()}, {score_cte('km-base-v1')}"


def _with_share(counts: DataFrame, group: str) -> DataFrame:
    total = F.sum("rows").over(Window.partitionBy(group))
    return counts.withColumn("share", F.col("rows") / total)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: rows, mean cleaned measures and how many rows needed repair."""
    model = named_model(spark, data_dir, BASE_MODEL)
    rows = product_rows(spark, data_dir).withColumn("__repair", any_needs_repair(FEATURES))
    clean, _ = clean_measures(rows)
    index, _ = model.nearest()
    return (
        clean.withColumn("prediction", index)
        .groupBy("prediction")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.avg(c).alias(f"mean_{c}") for c in FEATURES],
            F.count(F.when(F.col("__repair"), 1)).alias("repaired_rows"),
        )
    )


CLUSTER_PROFILE_SQL = (
    f"WITH rep AS (SELECT *, ("
    + " OR ".join(f"{c} IS NULL OR isnan({c}) OR {c} < 0" for c in FEATURES)
    + f") AS repair FROM nutrient_rows), {clean_cte('rep')}, {score_cte('km-base-v1')} "
    "SELECT prediction, count(*) AS rows, "
    + ", ".join(f"avg({c}) AS mean_{c}" for c in FEATURES)
    + ", count(*) FILTER (WHERE repair) AS repaired_rows FROM scored GROUP BY prediction"
)


def cluster_counts_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows per brand (exactly as stored) and cluster."""
    return scored_rows(spark, data_dir, extra=["brand"]).groupBy("brand", "prediction").agg(F.count(F.lit(1)).alias("rows"))


CLUSTER_COUNTS_BY_BRAND_SQL = f"WITH {_SCORED} SELECT brand, prediction, count(*) AS rows FROM scored GROUP BY brand, prediction"


def cluster_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows per category and cluster, with each pair's share of its category."""
    counts = scored_rows(spark, data_dir, extra=["category"]).groupBy("category", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    return _with_share(counts, "category")


CLUSTER_COUNTS_BY_CATEGORY_SQL = (
    f"WITH {_SCORED} SELECT category, prediction, count(*) AS rows, "
    "count(*) / sum(count(*)) OVER (PARTITION BY category) AS share FROM scored GROUP BY category, prediction"
)


def utc_month(ts: str) -> F.Column:
    """The month of a timestamp in UTC as 'yyyy-MM', whatever the session time zone.

    The instant is taken as a wall clock in the session zone and converted to the UTC wall clock.
    """
    wall = F.col(ts).cast("timestamp_ntz")
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), wall), "yyyy-MM")


def cluster_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster mix by the UTC month the measures were observed, with shares of each month."""
    scored = scored_rows(spark, data_dir, extra=["observed_at"]).withColumn("month", utc_month("observed_at"))
    counts = scored.groupBy("month", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    return _with_share(counts, "month")


CLUSTER_SHARE_BY_MONTH_SQL = (
    f"WITH {_SCORED} SELECT strftime(observed_at AT TIME ZONE 'UTC', '%Y-%m') AS month, prediction, count(*) AS rows, "
    "count(*) / sum(count(*)) OVER (PARTITION BY strftime(observed_at AT TIME ZONE 'UTC', '%Y-%m')) AS share "
    "FROM scored GROUP BY 1, 2"
)


def compare_models(spark: SparkSession, data_dir: str, model_a: str = BASE_MODEL, model_b: str = WIDE_MODEL) -> DataFrame:
    """Cross-tabulation of the mart rows' clusters under two models, both computed in one projection."""
    a = named_model(spark, data_dir, model_a)
    b = named_model(spark, data_dir, model_b)
    clean = clean_rows(spark, data_dir)
    return (
        clean.select(a.nearest()[0].alias("cluster_a"), b.nearest()[0].alias("cluster_b"))
        .groupBy("cluster_a", "cluster_b")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


COMPARE_MODELS_SQL = (
    f"WITH {clean_cte()}, {centers_cte('km-base-v1', 'ca')}, "
    "cb AS (SELECT list(center ORDER BY cluster) AS cs FROM model_centers WHERE model_id = 'km-k6-v3') "
    f"SELECT {nearest_expr('', 'ca.cs')} AS cluster_a, {nearest_expr('', 'cb.cs')} AS cluster_b, count(*) AS rows "
    "FROM mart, ca, cb GROUP BY 1, 2"
)


def within_cluster_cost(spark: SparkSession, data_dir: str, model_id: str = BASE_MODEL) -> DataFrame:
    """Rows of the mart and the sum of squared distances to their nearest centers."""
    return model_cost(clean_rows(spark, data_dir), named_model(spark, data_dir, model_id))


WITHIN_CLUSTER_COST_SQL = (
    f"WITH {clean_cte()}, {centers_cte('km-base-v1')}, d AS (SELECT list_transform(cs, lambda c: "
    + " + ".join(f"({c} - c[{i}]) * ({c} - c[{i}])" for i, c in enumerate(FEATURES, start=1))
    + ") AS d FROM mart, cs) SELECT count(*) AS rows, sum(list_min(d)) AS cost FROM d"
)


def silhouette_score(spark: SparkSession, data_dir: str, model_id: str = BASE_MODEL) -> DataFrame:
    """Mean silhouette of the mart rows under the model's clusters (squared Euclidean distance)."""
    return silhouette(clean_rows(spark, data_dir), named_model(spark, data_dir, model_id))


SILHOUETTE_SCORE_SQL = (
    f"WITH {_SCORED}, pts AS (SELECT prediction AS c, "
    + ", ".join(f"{c} AS x{i}" for i, c in enumerate(FEATURES))
    + ", "
    + " + ".join(f"{c} * {c}" for c in FEATURES)
    + " AS norm FROM scored), st AS (SELECT c, count(*) AS n, "
    + ", ".join(f"sum(x{i}) AS s{i}" for i in range(len(FEATURES)))
    + ", sum(norm) AS q FROM pts GROUP BY c), m AS (SELECT p.c AS pc, st.c AS sc, st.n, "
    "(st.n * p.norm - 2 * ("
    + " + ".join(f"p.x{i} * st.s{i}" for i in range(len(FEATURES)))
    + ") + st.q) AS total, p.rid FROM (SELECT *, row_number() OVER () AS rid FROM pts) p, st), "
    "per AS (SELECT rid, max(CASE WHEN pc = sc THEN n END) AS na, "
    "max(CASE WHEN pc = sc THEN total / greatest(n - 1, 1) END) AS a, "
    "min(CASE WHEN pc <> sc THEN total / n END) AS b FROM m GROUP BY rid) "
    "SELECT avg(CASE WHEN na <= 1 THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette, "
    "(SELECT count(*) FROM st) AS clusters FROM per"
)


def approx_median_by_cluster(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per cluster: exact rows and approximate medians of energy and sugars (rank error n / accuracy)."""
    scored = scored_rows(spark, data_dir)
    return scored.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("energy_100g", 0.5, accuracy).alias("median_energy"),
        F.percentile_approx("sugars_100g", 0.5, accuracy).alias("median_sugars"),
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of cleaned features (ten rows)."""
    return correlations(clean_rows(spark, data_dir))


FEATURE_CORRELATIONS_SQL = f"WITH {clean_cte()} " + " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 "
    f"AND max(abs({a})) < 'inf'::DOUBLE AND max(abs({b})) < 'inf'::DOUBLE THEN corr({a}, {b}) END AS correlation FROM mart"
    for i, a in enumerate(FEATURES)
    for b in FEATURES[i + 1 :]
)

# Bin widths of the distribution charts: 50 kcal for energy, 5 g for the other measures.
HISTOGRAM_WIDTHS = {
    "energy_100g": 50.0,
    "fat_100g": 5.0,
    "carbohydrates_100g": 5.0,
    "proteins_100g": 5.0,
    "sugars_100g": 5.0,
}


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feature and fixed-width bin of the cleaned values."""
    return histogram(clean_rows(spark, data_dir), HISTOGRAM_WIDTHS)


FEATURE_HISTOGRAMS_SQL = f"WITH {clean_cte()} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CASE WHEN isinf({c}) THEN NULL ELSE floor({c} / {w}) * {w} + 0.0 END AS bin_start, "
    f"count(*) AS rows FROM mart GROUP BY 2"
    for c, w in HISTOGRAM_WIDTHS.items()
)

# Percentiles reported for each feature.
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_feature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of each cleaned feature from one pass of quantile sketches."""
    return approx_quantiles(clean_rows(spark, data_dir), QUANTILES, FEATURES, accuracy)


def approx_distinct_codes_by_brand(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct barcodes per brand (HyperLogLog++, relative standard deviation ``rsd``)."""
    rows = product_rows(spark, data_dir, ["brand", "code"]).select("brand", "code")
    return rows.groupBy("brand").agg(F.approx_count_distinct("code", rsd).alias("codes"))
