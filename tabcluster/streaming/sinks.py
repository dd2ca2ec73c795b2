"""Epoch-folder sinks for ``foreachBatch`` and the readers that resolve them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcluster.sources import storage

EPOCH = "epoch"


def write_epoch(df: DataFrame, sink: str, epoch_id: int) -> None:
    """Replaces the folder of micro-batch ``epoch_id`` under ``sink`` with ``df``; a replay rewrites it whole."""
    df.write.mode("overwrite").parquet(f"{sink}/{EPOCH}={epoch_id:012d}")


def with_epochs(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All rows written to ``sink``, with the micro-batch that wrote them."""
    storage.make_dirs(spark, sink)
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])).parquet(sink)


def read_rows(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All rows written to ``sink``, without the epoch column."""
    return with_epochs(spark, sink, schema).select(*schema.names)


def read_before(spark: SparkSession, sink: str, schema: T.StructType, epoch_id: int) -> DataFrame:
    """The rows that micro-batches before ``epoch_id`` wrote to ``sink``."""
    return with_epochs(spark, sink, schema).where(F.col(EPOCH) < epoch_id).select(*schema.names)


def read_latest(spark: SparkSession, sink: str, schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """Per ``key``, the row from the newest epoch that wrote it: the final state of an update-mode stream."""
    rows = with_epochs(spark, sink, schema)
    rest = [c for c in schema.names if c not in key]
    latest = rows.groupBy(*key).agg(F.max(F.struct(EPOCH, *rest)).alias("__l"))
    return latest.select(*key, *[F.col(f"__l.{c}").alias(c) for c in rest]).select(*schema.names)
