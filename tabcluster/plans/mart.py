"""The clean feature table (the mart) and the jobs that prepare or inspect it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.functions.measures import needs_repair, valid_or_null
from tabcluster.operators.clean import build_mart, clean_by_group, fit_means_frame, impute_fit, negative_to_null
from tabcluster.operators.cluster import assemble_features
from tabcluster.operators.regression import fill_by_regression
from tabcluster.operators.results import preview
from tabcluster.operators.stats import missing_value_report as feature_missing_report
from tabcluster.operators.stats import sample_stddevs, scale_by
from tabcluster.plans.common import clean_rows, product_rows
from tabcluster.plans.duckdb_sql import clean_cte
from tabcluster.schemas import FEATURES, ID, MEASURE_LIMITS
from tabcluster.sources.csv_io import read_csv_typed, write_csv
from tabcluster.sources.models import save_scale
from tabcluster.sources.storage import exists, new_work_dir, refuse_overlap, remove_own
from tabcluster.sources.tables import table_path

_FEATURE_LIST = ", ".join(FEATURES)


def write_mart(source: DataFrame, destination: str, inputs: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Builds the mart from typed rows, replaces ``destination`` with it (Parquet) and returns it read back.

    Fails before writing when a feature has no valid value, and refuses a destination overlapping an input.
    """
    refuse_overlap(source.sparkSession, destination, list(inputs))
    mart = build_mart(source).select(F.col(ID).cast("bigint").alias(ID), *[F.col(c).cast("double") for c in FEATURES])
    return _replace(mart, destination)


def _replace(mart: DataFrame, destination: str) -> DataFrame:
    """Replaces ``destination`` with ``mart`` and returns it read back."""
    spark = mart.sparkSession
    if exists(spark, destination):
        # Computed into a fresh folder first, so a job that fails leaves the earlier mart as it was.
        staged = new_work_dir(spark, "staged-mart")
        mart.write.parquet(staged)
        spark.read.schema(mart.schema).parquet(staged).write.mode("overwrite").parquet(destination)
        remove_own(spark, staged)
    else:
        mart.write.parquet(destination)
    return spark.read.schema(mart.schema).parquet(destination)


def build_nutrient_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans all landed product rows as one batch and publishes the mart: id then the five features."""
    return write_mart(
        product_rows(spark, data_dir), new_work_dir(spark, "mart"), inputs=[table_path(data_dir, "nutrient_rows")]
    )


BUILD_NUTRIENT_MART_SQL = f"WITH {clean_cte()} SELECT id, {_FEATURE_LIST} FROM mart"


def write_mart_by_regression(source: DataFrame, destination: str, inputs: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Like :func:`write_mart`, but estimates missing measures from the row's other ones and keeps the row's origin."""
    refuse_overlap(source.sparkSession, destination, list(inputs))
    return _replace(fill_by_regression(source, MEASURE_LIMITS).select("batch_id", "line_no", ID, *FEATURES), destination)


def build_mart_by_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the mart with missing measures estimated so that repaired products keep their likely cluster."""
    rows = product_rows(spark, data_dir, ["batch_id", "line_no"])
    return write_mart_by_regression(rows, new_work_dir(spark, "mart"), inputs=[table_path(data_dir, "nutrient_rows")])


def null_negative_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every negative measure becomes NULL; rows, zeros, negative zero, NaN and NULL stay as they are."""
    rows = product_rows(spark, data_dir, ["batch_id", "line_no"])
    return negative_to_null(rows).select("batch_id", "line_no", ID, *FEATURES)


NULL_NEGATIVE_MEASURES_SQL = "SELECT batch_id, line_no, id, " + ", ".join(
    f"CASE WHEN {c} < 0 THEN NULL ELSE {c} END AS {c}" for c in FEATURES
) + " FROM nutrient_rows"


def fit_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with each feature's fill value: the mean of its valid values over all rows."""
    return fit_means_frame(product_rows(spark, data_dir))


FIT_FEATURE_MEANS_SQL = "SELECT " + ", ".join(
    f"avg({c}) FILTER (WHERE {c} >= 0 AND NOT isnan({c})) AS {c}" for c in FEATURES
) + " FROM nutrient_rows"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four mart rows by id (NULL ids last), then by the features in order."""
    mart = build_mart(product_rows(spark, data_dir))
    return preview(mart, [F.col(ID).asc_nulls_last(), *[F.col(c).asc() for c in FEATURES]], 4)


PREVIEW_ROWS_SQL = (
    f"WITH {clean_cte()} SELECT id, {_FEATURE_LIST} FROM mart ORDER BY id ASC NULLS LAST, {_FEATURE_LIST} LIMIT 4"
)


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mart row's id and its five cleaned measures as one array in feature order."""
    mart = build_mart(product_rows(spark, data_dir))
    return assemble_features(mart).select(ID, "features")


ASSEMBLE_FEATURE_VECTORS_SQL = f"WITH {clean_cte()} SELECT id, [{_FEATURE_LIST}] AS features FROM mart"


def scale_features_by_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mart feature divided by its sample standard deviation over the mart (0 where that is 0).

    The deviations are kept beside models, for :func:`tabcluster.sources.models.load_scale`.
    """
    mart = build_mart(product_rows(spark, data_dir))
    deviations = sample_stddevs(mart)
    save_scale(spark, new_work_dir(spark, "scale"), deviations)
    return scale_by(mart, deviations).select(ID, *FEATURES)


SCALE_FEATURES_BY_STDDEV_SQL = (
    f"WITH {clean_cte()}, sd AS (SELECT "
    + ", ".join(f"coalesce(stddev_samp({c}), 0) AS s_{c}" for c in FEATURES)
    + " FROM mart) SELECT id, "
    + ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE {c} / s_{c} END AS {c}" for c in FEATURES)
    + " FROM mart, sd"
)


def read_mart_back(spark: SparkSession, mart: DataFrame, destination: str, inputs: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Writes the mart as header CSV, reads it back with inferred types and checks them before use.

    The id must come back integral (widened to BIGINT) and every feature as DOUBLE; anything else means the
    file would be scored with the wrong types, so the job fails.
    """
    write_csv(mart, destination, header=True, inputs=inputs)
    back = read_csv_typed(spark, destination)
    types = dict(back.dtypes)
    if types.get(ID) not in ("int", "bigint", "string"):
        raise TypeError(f"mart id was read back as {types.get(ID)}")
    if types.get(ID) == "string" and back.where(F.col(ID).isNotNull()).limit(1).count():
        raise TypeError("mart id was read back as text")
    wrong = [c for c in FEATURES if types.get(c) != "double"]
    if wrong:
        raise TypeError(f"mart features read back with other types: {', '.join(f'{c} {types.get(c)}' for c in wrong)}")
    return back.select(F.col(ID).cast("bigint").alias(ID), *FEATURES)


def read_mart_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart written as header CSV and read back with inferred types, as the scoring step reads it."""
    mart = build_mart(product_rows(spark, data_dir))
    return read_mart_back(spark, mart, new_work_dir(spark, "mart-csv"), inputs=[table_path(data_dir, "nutrient_rows")])


READ_MART_CSV_INFERRED_SQL = BUILD_NUTRIENT_MART_SQL


def per_batch_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed batch cleaned on its own, filling missing measures with that batch's means."""
    rows = product_rows(spark, data_dir, ["batch_id", "line_no"])
    return clean_by_group(rows, ["batch_id"]).select("batch_id", "line_no", ID, *FEATURES)


PER_BATCH_MART_SQL = (
    "WITH nulled AS (SELECT * REPLACE ("
    + ", ".join(f"CASE WHEN {c} < 0 THEN NULL ELSE {c} END AS {c}" for c in FEATURES)
    + ") FROM nutrient_rows), means AS (SELECT batch_id, "
    + ", ".join(f"avg({c}) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS m_{c}" for c in FEATURES)
    + " FROM nulled GROUP BY batch_id) SELECT n.batch_id, n.line_no, n.id, "
    + ", ".join(f"CASE WHEN n.{c} IS NULL OR isnan(n.{c}) THEN m.m_{c} ELSE n.{c} END AS {c}" for c in FEATURES)
    + " FROM nulled n JOIN means m ON n.batch_id = m.batch_id"
)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: NULL, NaN, negative, sentinel, zero and valid cells, and the fill value they give."""
    return feature_missing_report(product_rows(spark, data_dir))


MISSING_VALUE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} IS NULL) AS null_cells, "
    f"count(*) FILTER (WHERE isnan({c})) AS nan_cells, count(*) FILTER (WHERE {c} < 0) AS negative_cells, "
    f"count(*) FILTER (WHERE {c} = -1) AS sentinel_cells, count(*) FILTER (WHERE {c} = 0) AS zero_cells, "
    f"count(*) FILTER (WHERE {c} >= 0 AND NOT isnan({c})) AS valid_cells, "
    f"avg({c}) FILTER (WHERE {c} >= 0 AND NOT isnan({c})) AS fill_value FROM nutrient_rows"
    for c in FEATURES
)


def feature_means_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cleaned measures per brand as stored (case and spaces matter; NULL brands form one group)."""
    rows = clean_rows(spark, data_dir, ["brand"])
    return rows.groupBy("brand").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(f"mean_{c}") for c in FEATURES]
    )


FEATURE_MEANS_BY_BRAND_SQL = (
    f"WITH {clean_cte()} SELECT brand, count(*) AS rows, "
    + ", ".join(f"avg({c}) AS mean_{c}" for c in FEATURES)
    + " FROM mart GROUP BY brand"
)


def batch_fill_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and feature: cells needing a fill, the batch's fill value, the all-rows one and their gap.

    A batch whose fill value sits far from the all-rows value, with many cells to fill, is one whose
    repaired rows would change most if batches were cleaned on their own. One grouped pass with partial
    aggregation; the all-rows values are literals.
    """
    rows = product_rows(spark, data_dir, ["batch_id"])
    overall = impute_fit(rows)
    per_batch = rows.groupBy("batch_id").agg(
        *[F.count(F.when(needs_repair(c), 1)).alias(f"{c}__cells_to_fill") for c in FEATURES],
        *[F.avg(valid_or_null(c)).alias(f"{c}__batch_fill") for c in FEATURES],
    )
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"{c}__cells_to_fill").cast("long").alias("cells_to_fill"),
            F.col(f"{c}__batch_fill").alias("batch_fill"),
            F.lit(float(overall[c])).alias("global_fill"),
            (F.col(f"{c}__batch_fill") - F.lit(float(overall[c]))).alias("shift"),
        )
        for c in FEATURES
    ]
    return per_batch.select("batch_id", F.inline(F.array(*entries)))


BATCH_FILL_DRIFT_SQL = (
    "WITH g AS (SELECT "
    + ", ".join(f"avg({c}) FILTER (WHERE {c} >= 0 AND NOT isnan({c})) AS g_{c}" for c in FEATURES)
    + " FROM nutrient_rows) "
    + " UNION ALL ".join(
        f"SELECT batch_id, '{c}' AS feature, count(*) FILTER (WHERE {c} IS NULL OR isnan({c}) OR {c} < 0) AS cells_to_fill, "
        f"avg({c}) FILTER (WHERE {c} >= 0 AND NOT isnan({c})) AS batch_fill, any_value(g_{c}) AS global_fill, "
        f"avg({c}) FILTER (WHERE {c} >= 0 AND NOT isnan({c})) - any_value(g_{c}) AS shift FROM nutrient_rows, g GROUP BY batch_id"
        for c in FEATURES
    )
)
