"""Scoring the mart with a saved model, exporting stamped predictions, and distance-based views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.functions.distance import nearest
from tabcluster.functions.measures import any_needs_repair
from tabcluster.operators.clean import (
    build_mart,
    clean_measures,
    fill_missing,
    group_fill_column,
    impute_fit,
    join_group_means,
    negative_to_null,
)
from tabcluster.operators.cluster import assign_clusters, assign_with_distance, complete_rows, guard_vectors
from tabcluster.operators.results import preview, select_predictions, stamp_run
from tabcluster.plans.common import BASE_MODEL, FIXED_RUN_TS, SCALED_MODEL, named_model, product_rows
from tabcluster.plans.duckdb_sql import centers_cte, clean_cte, nearest_expr, score_cte
from tabcluster.plans.mart import write_mart
from tabcluster.schemas import FEATURES, ID, PREDICTIONS
from tabcluster.sources.csv_io import export_predictions as write_predictions
from tabcluster.sources.models import ClusterModel
from tabcluster.sources.storage import new_work_dir, refuse_overlap, remove_own
from tabcluster.sources.tables import table_path


def score_mart(mart: DataFrame, model: ClusterModel, run_ts: str | None = None) -> DataFrame:
    """Stamped predictions for a mart: (id, prediction, run_ts). Fails on a NULL or NaN feature."""
    return stamp_run(select_predictions(assign_clusters(guard_vectors(mart, model.features), model)), run_ts)


def score_nutrient_mart(spark: SparkSession, data_dir: str, model_id: str = BASE_MODEL, run_ts: str = FIXED_RUN_TS) -> DataFrame:
    """Builds and publishes the mart, reads it back and gives each row its nearest center and the run time."""
    model = named_model(spark, data_dir, model_id)
    mart = write_mart(product_rows(spark, data_dir), new_work_dir(spark, "mart"), [table_path(data_dir, "nutrient_rows")])
    return score_mart(mart, model, run_ts)


SCORE_NUTRIENT_MART_SQL = f"WITH {clean_cte()}, {score_cte('km-base-v1')} SELECT id, prediction, '2025-01-01 00:00:00' AS run_ts FROM scored"


def publish_predictions(spark: SparkSession, predictions: DataFrame, destination: str, inputs: Sequence[str], header: bool | None = None) -> DataFrame:
    """Replaces ``destination`` with the predictions as CSV and returns them read back.

    ``inputs`` names every path that the predictions are read from. They are computed into a fresh folder first, so
    a job that fails leaves the earlier output as it was.
    """
    refuse_overlap(spark, destination, inputs)
    staged = new_work_dir(spark, "staged-predictions")
    predictions.write.parquet(staged)
    write_predictions(spark.read.schema(predictions.schema).parquet(staged), destination, inputs, header)
    remove_own(spark, staged)
    use_header = header if header is not None else not destination.startswith("hdfs://")
    return spark.read.schema(PREDICTIONS).option("header", "true" if use_header else "false").csv(destination)


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the mart and writes the stamped predictions as CSV, with the layout the destination implies."""
    preds = score_nutrient_mart(spark, data_dir)
    inputs = [table_path(data_dir, t) for t in ("nutrient_rows", "cluster_models", "model_centers")]
    return publish_predictions(spark, preds, new_work_dir(spark, "predictions"), inputs)


EXPORT_PREDICTIONS_SQL = SCORE_NUTRIENT_MART_SQL


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four stamped predictions by id (NULL ids last), then prediction."""
    preds = score_mart(build_mart(product_rows(spark, data_dir)), named_model(spark, data_dir, BASE_MODEL), FIXED_RUN_TS)
    return preview(preds, [F.col(ID).asc_nulls_last(), F.col("prediction").asc()], 4)


PREVIEW_PREDICTIONS_SQL = (
    f"WITH {clean_cte()}, {score_cte('km-base-v1')} SELECT id, prediction, '2025-01-01 00:00:00' AS run_ts "
    "FROM scored ORDER BY id ASC NULLS LAST, prediction LIMIT 4"
)


def rerun_scoring(spark: SparkSession, source: DataFrame, model: ClusterModel, mart_dir: str, predictions_dir: str,
                  run_ts: str, inputs: Sequence[str]) -> DataFrame:
    """Cleans and scores, replacing whatever a stopped attempt left in the mart and prediction folders.

    Both folders are overwritten as a whole, so no file of an earlier attempt survives, and the prediction
    folder is only read after its write job committed. Running it again gives the same output.
    """
    refuse_overlap(spark, predictions_dir, [mart_dir, *inputs])
    mart = write_mart(source, mart_dir, inputs)
    return publish_predictions(spark, score_mart(mart, model, run_ts), predictions_dir, [mart_dir, *inputs])


def assign_nearest_center(spark: SparkSession, data_dir: str, model_id: str = BASE_MODEL) -> DataFrame:
    """Complete, valid rows (no cleaning) with their nearest center of ``model_id``."""
    model = named_model(spark, data_dir, model_id)
    rows = complete_rows(product_rows(spark, data_dir, ["batch_id", "line_no"]))
    return assign_clusters(rows, model).select("batch_id", "line_no", ID, "prediction")


ASSIGN_NEAREST_CENTER_SQL = (
    "WITH kept AS (SELECT * FROM nutrient_rows WHERE "
    + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}) AND {c} >= 0 AND {c} < 'inf'::DOUBLE" for c in FEATURES)
    + f"), {score_cte('km-base-v1', source='kept')} SELECT batch_id, line_no, id, prediction FROM scored"
)


def score_with_scaled_model(spark: SparkSession, data_dir: str, model_id: str = SCALED_MODEL) -> DataFrame:
    """Scores the mart with a model trained on scaled features, dividing by the model's stored scale."""
    model = named_model(spark, data_dir, model_id)
    return score_mart(build_mart(product_rows(spark, data_dir)), model, FIXED_RUN_TS)


SCORE_WITH_SCALED_MODEL_SQL = (
    f"WITH {clean_cte()}, {score_cte('km-std-v2', scaled=True)} "
    "SELECT id, prediction, '2025-01-01 00:00:00' AS run_ts FROM scored"
)


def distance_to_assigned_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mart row's nearest center and its Euclidean distance to it."""
    model = named_model(spark, data_dir, BASE_MODEL)
    return assign_with_distance(build_mart(product_rows(spark, data_dir)), model).select(ID, "prediction", "distance")


DISTANCE_TO_ASSIGNED_CENTER_SQL = (
    f"WITH {clean_cte()}, {score_cte('km-base-v1')}, cs AS (SELECT list(center ORDER BY cluster) AS cs FROM model_centers "
    "WHERE model_id = 'km-base-v1') SELECT id, prediction, sqrt("
    + " + ".join(f"({c} - cs[prediction + 1][{i}]) * ({c} - cs[prediction + 1][{i}])" for i, c in enumerate(FEATURES, start=1))
    + ") AS distance FROM scored, cs"
)


def top_outlier_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` cleaned rows farthest from their nearest center, planned as a distributed top-n."""
    model = named_model(spark, data_dir, BASE_MODEL)
    clean, _ = clean_measures(product_rows(spark, data_dir, ["batch_id", "line_no"]))
    scored = assign_with_distance(clean, model)
    return scored.orderBy(F.col("distance").desc()).limit(n).select("batch_id", "line_no", ID, "prediction", "distance")


def batch_vs_global_fill_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose cluster differs between batch-mean and all-rows-mean filling.

    Only rows needing repair can differ, so both fills and both scorings run on those rows alone: the
    all-rows means are literals and the per-batch means (taken over every row of each batch) are joined on
    the batch id. Both predictions are computed in the same projection, so no second join is needed.
    """
    model = named_model(spark, data_dir, BASE_MODEL)
    rows = product_rows(spark, data_dir, ["batch_id", "line_no"])
    global_means = impute_fit(rows)
    repaired = negative_to_null(rows.where(any_needs_repair(FEATURES)))
    with_batch = join_group_means(repaired, rows, ["batch_id"])
    fills = {}
    for c in FEATURES:
        fills[f"g_{c}"] = fill_missing(c, F.lit(float(global_means[c])))
        fills[f"b_{c}"] = fill_missing(c, F.col(group_fill_column(c)))
    filled = with_batch.withColumns(fills)
    g_index, _ = nearest([f"g_{c}" for c in model.features], model.centers, model.model_scale())
    b_index, _ = nearest([f"b_{c}" for c in model.features], model.centers, model.model_scale())
    return (
        filled.select("batch_id", "line_no", ID, g_index.alias("global_prediction"), b_index.alias("batch_prediction"))
        .where(F.col("global_prediction") != F.col("batch_prediction"))
    )


BATCH_VS_GLOBAL_FILL_CHANGES_SQL = (
    "WITH bn AS (SELECT batch_id, line_no, id, "
    + ", ".join(f"CASE WHEN {c} < 0 THEN NULL ELSE {c} END AS {c}" for c in FEATURES)
    + " FROM nutrient_rows), gm AS (SELECT "
    + ", ".join(f"avg({c}) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS m_{c}" for c in FEATURES)
    + " FROM bn), bm AS (SELECT batch_id, "
    + ", ".join(f"avg({c}) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS m_{c}" for c in FEATURES)
    + " FROM bn GROUP BY batch_id), "
    + centers_cte("km-base-v1")
    + ", filled AS (SELECT n.batch_id, n.line_no, n.id, "
    + ", ".join(f"CASE WHEN n.{c} IS NULL OR isnan(n.{c}) THEN g.m_{c} ELSE n.{c} END AS g_{c}" for c in FEATURES)
    + ", "
    + ", ".join(f"CASE WHEN n.{c} IS NULL OR isnan(n.{c}) THEN b.m_{c} ELSE n.{c} END AS b_{c}" for c in FEATURES)
    + " FROM bn n JOIN bm b ON n.batch_id = b.batch_id, gm g), scored AS (SELECT batch_id, line_no, id, "
    + nearest_expr("g_")
    + " AS global_prediction, "
    + nearest_expr("b_")
    + " AS batch_prediction FROM filled, cs) "
    "SELECT * FROM scored WHERE global_prediction <> batch_prediction"
)
