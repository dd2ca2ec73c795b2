"""The input tables, read from a folder of Parquet files named after the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Reads table ``name`` under ``base``; naming ``columns`` prunes the Parquet scan to them."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df
