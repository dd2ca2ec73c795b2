"""Replaying logged scoring runs on the records that were known when they ran."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcluster.functions.distance import nearest
from tabcluster.functions.measures import null_if_negative, valid_or_null
from tabcluster.operators.clean import fill_missing
from tabcluster.plans.common import BASE_MODEL, WIDE_MODEL, named_model
from tabcluster.plans.duckdb_sql import nearest_expr
from tabcluster.schemas import FEATURES, ID
from tabcluster.sources.models import ClusterModel
from tabcluster.sources.storage import new_work_dir
from tabcluster.sources.tables import read_table

RUN_MODELS = {"run-rescore-k6": WIDE_MODEL}
"""The model of each run that did not use the base model."""


def means_as_of(rows: DataFrame, times: DataFrame) -> DataFrame:
    """``times`` (``as_of``, a few different moments) with each feature's mean over the rows loaded until then.

    One pass sums the rows between each moment and the one before; running sums over those slices give every mean.
    """
    moments = sorted(r[0] for r in times.collect())
    if not moments:
        return times.select("as_of", *[F.lit(None).cast("double").alias(f"mean_{c}") for c in FEATURES])
    ends = F.array(*[F.lit(m) for m in moments])
    slices = rows.withColumn("as_of", F.array_min(F.filter(ends, lambda m: m >= F.col("loaded_at")))).where("as_of is not null")
    sums = slices.groupBy("as_of").agg(
        *[F.sum(valid_or_null(c)).alias(f"sum_{c}") for c in FEATURES], *[F.count(valid_or_null(c)).alias(f"n_{c}") for c in FEATURES]
    )
    until = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)  # one row a moment
    total = lambda c: F.sum(c).over(until)
    return times.join(sums, "as_of", "left").select(
        "as_of", *[F.try_divide(total(f"sum_{c}"), total(f"n_{c}")).alias(f"mean_{c}") for c in FEATURES]
    )


def replay(log: DataFrame, rows: DataFrame, models: Mapping[str, ClusterModel], base: ClusterModel) -> DataFrame:
    """The logged ``run_id``, ``id`` and ``prediction`` that a replay of the run does not give, with what it gives.

    A run is replayed at its smallest run_ts, on all rows loaded until then: they are cleaned with their own means and
    scored by the run's model in ``models``, else by ``base``. Runs whose time cannot be read replay no rows.
    """
    spark = log.sparkSession
    work = new_work_dir(spark, "audit")
    runs = log.groupBy("run_id").agg(F.try_to_timestamp(F.concat(F.min("run_ts"), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")).alias("as_of"))
    runs.write.parquet(f"{work}/runs")
    runs = spark.read.parquet(f"{work}/runs").where("as_of is not null")
    runs = runs.join(means_as_of(rows, runs.select("as_of").distinct()), "as_of")
    logged = log.where(F.col(ID).isNotNull()).select("run_id", ID, "prediction").distinct()
    # Equal measures of a product count from the first time they were loaded.
    known = rows.where(F.col(ID).isNotNull()).select(ID, "loaded_at", *[null_if_negative(c).alias(c) for c in FEATURES])
    known = known.groupBy(ID, *FEATURES).agg(F.min("loaded_at").alias("loaded_at"))
    replayed = logged.select("run_id", ID).distinct().join(runs, "run_id").join(known, ID).where("loaded_at <= as_of")
    filled = {f"x_{c}": fill_missing(c, F.col(f"mean_{c}")) for c in FEATURES}

    def cluster(model: ClusterModel) -> Column:
        return nearest([f"x_{c}" for c in model.features], model.centers, model.model_scale())[0]

    predicted = cluster(base)
    for run, model in models.items():
        predicted = F.when(F.col("run_id") == run, cluster(model)).otherwise(predicted)
    expected = replayed.withColumns(filled).groupBy("run_id", ID).agg(F.array_sort(F.collect_set(predicted)).alias("expected"))
    joined = logged.join(expected, ["run_id", ID], "left").withColumn("expected", F.coalesce("expected", F.array().cast("array<int>")))
    return joined.where(~F.array_contains("expected", F.col("prediction"))).select("run_id", ID, "prediction", "expected")


def audit_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions that the records known at their run's time do not give."""
    log = read_table(spark, data_dir, "prediction_log", ["run_id", "run_ts", ID, "prediction"])
    rows = read_table(spark, data_dir, "nutrient_rows", [ID, "loaded_at", *FEATURES])
    models = {run: named_model(spark, data_dir, model) for run, model in RUN_MODELS.items()}
    return replay(log, rows, models, named_model(spark, data_dir, BASE_MODEL))


_VALID = "CASE WHEN n.{c} < 0 OR isnan(n.{c}) THEN NULL ELSE n.{c} END"

AUDIT_LOGGED_PREDICTIONS_SQL = (
    "WITH runs AS (SELECT run_id, try_strptime(min(run_ts), '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS as_of, "
    f"CASE run_id WHEN 'run-rescore-k6' THEN '{WIDE_MODEL}' ELSE '{BASE_MODEL}' END AS model_id FROM prediction_log GROUP BY run_id), "
    "models AS (SELECT model_id, list(center ORDER BY cluster) AS cs FROM model_centers GROUP BY model_id), "
    "filled AS (SELECT run_id, n.id, cs, "
    + ", ".join(f"coalesce({_VALID.format(c=c)}, avg({_VALID.format(c=c)}) OVER (PARTITION BY run_id)) AS {c}" for c in FEATURES)
    + " FROM runs JOIN models USING (model_id) JOIN nutrient_rows n ON n.loaded_at <= as_of), "
    f"replayed AS (SELECT run_id, id, list_sort(list(DISTINCT {nearest_expr()})) AS expected FROM filled WHERE id IS NOT NULL GROUP BY run_id, id) "
    "SELECT DISTINCT l.run_id, l.id, l.prediction, coalesce(expected, []::INTEGER[]) AS expected FROM prediction_log l "
    "LEFT JOIN replayed r ON r.run_id = l.run_id AND r.id = l.id "
    "WHERE l.id IS NOT NULL AND NOT list_contains(coalesce(expected, []::INTEGER[]), l.prediction)"
)
