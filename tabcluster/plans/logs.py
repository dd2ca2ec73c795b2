"""The prediction log: summaries of logged runs, changes between runs, and appending or replacing runs.

A published log is a table with one partition per run (:mod:`tabcluster.sources.partitions`), so appending a run writes
only that run and a rerun that replaces a run rewrites only that run.

The log has no key. One run can hold a third of the rows or more, so every summary first aggregates by the
whole row or by (id, run) with partial aggregation, and only then by run; no run's rows are gathered in one
task. The distinct predictions of an id in a run are at most k values, so collecting them into a set is
bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcluster.operators.results import check_run_text
from tabcluster.schemas import PREDICTION_LOG
from tabcluster.sources.partitions import append, create_table, replace_partition
from tabcluster.sources.tables import read_table

LOG_COLUMNS = ["id", "prediction", "run_id", "run_ts"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log", LOG_COLUMNS)


def prediction_changes_between_runs(spark: SparkSession, data_dir: str, run_a: str = "run-2024q1", run_b: str = "run-rescore-k6") -> DataFrame:
    """Ids logged in both runs whose sorted sets of distinct predictions differ."""
    log = _log(spark, data_dir).where(F.col("id").isNotNull() & F.col("run_id").isin(run_a, run_b))
    per_id = log.groupBy("id").agg(
        F.array_sort(F.collect_set(F.when(F.col("run_id") == run_a, F.col("prediction")))).alias("predictions_a"),
        F.array_sort(F.collect_set(F.when(F.col("run_id") == run_b, F.col("prediction")))).alias("predictions_b"),
    )
    return per_id.where(
        (F.size("predictions_a") > 0) & (F.size("predictions_b") > 0) & (F.col("predictions_a") != F.col("predictions_b"))
    )


PREDICTION_CHANGES_BETWEEN_RUNS_SQL = (
    "WITH a AS (SELECT id, list_sort(list(DISTINCT prediction)) AS p FROM prediction_log WHERE run_id = 'run-2024q1' "
    "AND id IS NOT NULL GROUP BY id), b AS (SELECT id, list_sort(list(DISTINCT prediction)) AS p FROM prediction_log "
    "WHERE run_id = 'run-rescore-k6' AND id IS NOT NULL GROUP BY id) "
    "SELECT a.id, a.p AS predictions_a, b.p AS predictions_b FROM a JOIN b ON a.id = b.id WHERE a.p <> b.p"
)


def latest_prediction_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged id with the distinct predictions of its latest run (greatest run_ts, then run_id)."""
    log = _log(spark, data_dir).where(F.col("id").isNotNull())
    per_run = log.groupBy("id", "run_id").agg(
        F.max("run_ts").alias("run_ts"), F.array_sort(F.collect_set("prediction")).alias("predictions")
    )
    latest = per_run.groupBy("id").agg(F.max(F.struct("run_ts", "run_id", "predictions")).alias("l"))
    return latest.select("id", F.col("l.run_id").alias("run_id"), F.col("l.run_ts").alias("run_ts"), F.col("l.predictions").alias("predictions"))


LATEST_PREDICTION_PER_ID_SQL = (
    "WITH r AS (SELECT id, max(run_ts) AS run_ts, run_id, list_sort(list(DISTINCT prediction)) AS predictions FROM prediction_log "
    "WHERE id IS NOT NULL GROUP BY id, run_id) "
    "SELECT id, run_id, run_ts, predictions FROM r QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, run_id DESC) = 1"
)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: first run_ts, rows, distinct non-NULL ids, NULL-id rows, double-written rows, clusters, max prediction."""
    whole = _log(spark, data_dir).groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_id = whole.groupBy("run_id", "id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("run_ts").alias("run_ts"),
        F.max("prediction").alias("max_prediction"),
    )
    clusters = whole.select("run_id", "prediction").distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("clusters"))
    runs = per_id.groupBy("run_id").agg(
        F.min("run_ts").alias("run_ts"),
        F.sum("rows").alias("rows"),
        F.count("id").alias("distinct_ids"),
        F.sum(F.when(F.col("id").isNull(), F.col("rows")).otherwise(0)).alias("null_id_rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("duplicate_rows"),
        F.max("max_prediction").alias("max_prediction"),
    )
    return runs.join(clusters, "run_id").select(
        "run_id",
        "run_ts",
        F.col("rows").cast("long"),
        F.col("distinct_ids").cast("long"),
        F.col("null_id_rows").cast("long"),
        F.col("duplicate_rows").cast("long"),
        F.col("clusters").cast("long"),
        F.col("max_prediction").cast("int"),
    )


RUN_SUMMARY_SQL = (
    "SELECT run_id, min(run_ts) AS run_ts, count(*) AS rows, count(DISTINCT id) AS distinct_ids, "
    "count(*) FILTER (WHERE id IS NULL) AS null_id_rows, "
    "count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, prediction, l2.run_id, run_ts FROM prediction_log l2 WHERE l2.run_id = l.run_id)) AS duplicate_rows, "
    "count(DISTINCT prediction) AS clusters, max(prediction) AS max_prediction FROM prediction_log l GROUP BY run_id"
)


def duplicate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole log rows written more than once, with their number of copies."""
    return (
        _log(spark, data_dir)
        .groupBy(*LOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_LOG_ROWS_SQL = (
    "SELECT id, prediction, run_id, run_ts, count(*) AS copies FROM prediction_log GROUP BY ALL HAVING count(*) > 1"
)


def log_cluster_counts_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged rows per run and cluster, with each cluster's share of its run."""
    counts = _log(spark, data_dir).groupBy("run_id", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("run_id")))


LOG_CLUSTER_COUNTS_BY_RUN_SQL = (
    "SELECT run_id, prediction, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share "
    "FROM prediction_log GROUP BY run_id, prediction"
)


def unscored_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ids with no prediction in any logged run: their rows and first landing time."""
    landed = (
        read_table(spark, data_dir, "nutrient_rows", ["id", "loaded_at"])
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first_loaded_at"))
    )
    # Distinct first: an id logged very often is combined on the map side instead of skewing the join.
    logged = _log(spark, data_dir).select("id").where(F.col("id").isNotNull()).distinct()
    return landed.join(logged, "id", "left_anti")


UNSCORED_IDS_SQL = (
    "SELECT id, count(*) AS rows, min(loaded_at) AS first_loaded_at FROM nutrient_rows WHERE id IS NOT NULL "
    "AND id NOT IN (SELECT id FROM prediction_log WHERE id IS NOT NULL) GROUP BY id"
)


def create_log(spark: SparkSession, table: str) -> str:
    """The prediction log ``table``, one partition for each run, created if absent."""
    return create_table(spark, table, PREDICTION_LOG, "run_id")


def stamped(predictions: DataFrame, run_id: str, run_ts: str) -> DataFrame:
    check_run_text(run_id, "run_id")
    check_run_text(run_ts, "run_ts")
    return predictions.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("prediction").cast("int").alias("prediction"),
        F.lit(run_id).alias("run_id"),
        F.lit(run_ts).alias("run_ts"),
    )


def append_run(predictions: DataFrame, log: str, run_id: str, run_ts: str) -> None:
    """Appends one run's (id, prediction) rows with its run id and time; nothing is overwritten."""
    append(stamped(predictions, run_id, run_ts), log)


def replace_run(predictions: DataFrame, log: str, run_id: str, run_ts: str) -> None:
    """Makes ``predictions`` the whole content of run ``run_id``; other runs are not read or rewritten.

    The new rows are written beside the old ones before the log switches to them, so readers see the old run or the new
    one, and running it again with the same rows gives the same log.
    """
    replace_partition(stamped(predictions, run_id, run_ts), log, "run_id", run_id)
