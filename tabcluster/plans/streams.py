"""The streaming jobs run over the landed tables, each to completion, returning its final sink or state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabcluster.plans.common import BASE_MODEL, named_model
from tabcluster.plans.duckdb_sql import centers_cte, nearest_expr
from tabcluster.schemas import FEATURES, LOAD_MANIFEST, PRODUCT_ROWS, RAW_CELLS
from tabcluster.plans.landing import create_source_table
from tabcluster.sources.partitions import BUCKET, new_name
from tabcluster.sources.storage import new_work_dir
from tabcluster.sources.tables import table_path
from tabcluster.streaming import batches, jobs
from tabcluster.streaming.sinks import read_latest, read_rows


def _source(data_dir: str, name: str) -> str:
    # A glob, so that the stream reads exactly one table's file even though its folder holds others.
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.read_stream(spark, _source(data_dir, "nutrient_rows"), PRODUCT_ROWS)


def stream_score_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete arriving product rows with their nearest center; incomplete rows go to a quarantine."""
    work = new_work_dir(spark, "stream-score")
    model = named_model(spark, data_dir, BASE_MODEL)
    jobs.run_score_arrivals(_products(spark, data_dir), model, f"{work}/predictions", f"{work}/quarantine", f"{work}/checkpoint")
    return read_rows(spark, f"{work}/predictions", jobs.SCORED_ARRIVALS)


_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}) AND {c} >= 0 AND {c} < 'inf'::DOUBLE" for c in FEATURES)

STREAM_SCORE_ARRIVALS_SQL = (
    f"WITH {centers_cte('km-base-v1')} SELECT batch_id, line_no, id, {nearest_expr()} AS prediction "
    f"FROM nutrient_rows, cs WHERE {_COMPLETE}"
)


def stream_clean_and_score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the streamed batches scored after its batch was cleaned on its own; batches without means are held."""
    work = new_work_dir(spark, "stream-batches")
    model = named_model(spark, data_dir, BASE_MODEL)
    batches.run_clean_and_score_batches(_products(spark, data_dir), model, f"{work}/scored", f"{work}/checkpoint")
    return batches.predictions(spark, f"{work}/scored")


_VALID = "CASE WHEN {c} >= 0 AND NOT isnan({c}) THEN {c} END"

STREAM_CLEAN_AND_SCORE_BATCHES_SQL = (
    f"WITH {centers_cte('km-base-v1')}, filled AS (SELECT batch_id, line_no, id, "
    + ", ".join(f"coalesce({_VALID.format(c=c)}, avg({_VALID.format(c=c)}) OVER b) AS {c}" for c in FEATURES)
    + " FROM nutrient_rows WINDOW b AS (PARTITION BY batch_id)) "
    f"SELECT batch_id, line_no, id, {nearest_expr()} AS prediction FROM filled, cs WHERE {' AND '.join(f'{c} IS NOT NULL' for c in FEATURES)}"
)


def stream_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running counts of complete arrivals per nearest cluster."""
    work = new_work_dir(spark, "stream-counts")
    model = named_model(spark, data_dir, BASE_MODEL)
    jobs.run_cluster_counts(_products(spark, data_dir), model, f"{work}/counts", f"{work}/checkpoint")
    return read_latest(spark, f"{work}/counts", jobs.CLUSTER_COUNTS, ["prediction"])


STREAM_CLUSTER_COUNTS_SQL = (
    f"WITH {centers_cte('km-base-v1')} SELECT {nearest_expr()} AS prediction, count(*) AS rows "
    f"FROM nutrient_rows, cs WHERE {_COMPLETE} GROUP BY 1"
)


def stream_running_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running fill value of each feature over the streamed rows."""
    work = new_work_dir(spark, "stream-means")
    jobs.run_running_means(_products(spark, data_dir), f"{work}/means", f"{work}/checkpoint")
    return read_latest(spark, f"{work}/means", jobs.RUNNING_MEANS, ["feature"])


STREAM_RUNNING_MEANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} >= 0 AND NOT isnan({c})) AS valid_cells, "
    f"avg({c}) FILTER (WHERE {c} >= 0 AND NOT isnan({c})) AS mean FROM nutrient_rows"
    for c in FEATURES
)


def stream_cluster_counts_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts per cluster of complete arrivals by observation time, late records dropped."""
    work = new_work_dir(spark, "stream-windows")
    model = named_model(spark, data_dir, BASE_MODEL)
    jobs.run_cluster_counts_by_window(_products(spark, data_dir), model, f"{work}/windows", f"{work}/checkpoint")
    return read_latest(spark, f"{work}/windows", jobs.WINDOW_COUNTS, ["window_start", "window_end", "prediction"])


def stream_dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record stream without repeated landed lines."""
    work = new_work_dir(spark, "stream-dedupe")
    jobs.run_dedupe_rows(_products(spark, data_dir), f"{work}/rows", f"{work}/checkpoint")
    return read_rows(spark, f"{work}/rows", PRODUCT_ROWS)


STREAM_DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM nutrient_rows"


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table kept by merging the record stream by id, each id holding its latest record."""
    work = new_work_dir(spark, "stream-upsert")
    table = create_source_table(spark, new_name("source_table"))
    jobs.run_upsert_latest(_products(spark, data_dir), table, f"{work}/checkpoint")
    return spark.table(table).drop(BUCKET)


STREAM_UPSERT_LATEST_SQL = (
    "SELECT * FROM nutrient_rows WHERE id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) = 1"
)


def stream_latest_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's current status from the manifest stream."""
    work = new_work_dir(spark, "stream-manifest")
    stream = jobs.read_stream(spark, _source(data_dir, "load_manifest"), LOAD_MANIFEST)
    jobs.run_latest_batch_status(stream, f"{work}/status", f"{work}/checkpoint")
    return read_latest(spark, f"{work}/status", jobs.BATCH_STATUS, ["batch_id"])


STREAM_LATEST_BATCH_STATUS_SQL = (
    "SELECT batch_id, arg_max(status, landed_at) AS status, max(landed_at) AS landed_at, "
    "arg_max(claimed_rows, landed_at) AS claimed_rows, count(*) AS attempts FROM load_manifest GROUP BY batch_id"
)


def stream_type_raw_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good raw rows typed as they arrive; bad rows go to a quarantine sink."""
    work = new_work_dir(spark, "stream-typing")
    stream = jobs.read_stream(spark, _source(data_dir, "raw_nutrient_cells"), RAW_CELLS)
    jobs.run_type_raw_cells(stream, f"{work}/typed", f"{work}/quarantine", f"{work}/checkpoint")
    return read_rows(spark, f"{work}/typed", jobs.TYPED_CELLS)


def _stream_type_sql() -> str:
    from tabcluster.plans.landing import READ_WITH_DECLARED_SCHEMA_SQL

    cols = ", ".join(["source_file", "line_no", "id", *FEATURES])
    return f"SELECT {cols} FROM ({READ_WITH_DECLARED_SCHEMA_SQL}) WHERE NOT malformed"


STREAM_TYPE_RAW_CELLS_SQL = _stream_type_sql()

