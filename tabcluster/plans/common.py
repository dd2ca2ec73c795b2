"""Inputs shared by the jobs: product rows, named models and scored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabcluster.operators.clean import clean_measures
from tabcluster.schemas import FEATURES, ID
from tabcluster.sources.models import ClusterModel, load_from_tables
from tabcluster.sources.tables import read_table

BASE_MODEL = "km-base-v1"
SCALED_MODEL = "km-std-v2"
WIDE_MODEL = "km-k6-v3"
FIXED_RUN_TS = "2025-01-01 00:00:00"


def product_rows(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Landed product rows with the id, the features and ``extra`` columns; other columns are not read."""
    return read_table(spark, data_dir, "nutrient_rows", [ID, *FEATURES, *[c for c in extra if c not in (ID, *FEATURES)]])


def named_model(spark: SparkSession, data_dir: str, model_id: str) -> ClusterModel:
    """Loads and checks one model from the model tables."""
    return load_from_tables(
        read_table(spark, data_dir, "cluster_models"), read_table(spark, data_dir, "model_centers"), model_id
    )


def clean_rows(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Product rows cleaned as one batch, keeping ``extra`` columns beside id and features."""
    clean, _ = clean_measures(product_rows(spark, data_dir, extra))
    return clean


def scored_rows(spark: SparkSession, data_dir: str, model_id: str = BASE_MODEL, extra: Sequence[str] = ()) -> DataFrame:
    """Clean rows with ``prediction``, the nearest center of ``model_id``."""
    model = named_model(spark, data_dir, model_id)
    index, _ = model.nearest()
    return clean_rows(spark, data_dir, extra).withColumn("prediction", index)
