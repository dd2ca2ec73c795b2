"""Reading corpus tables, staging intermediate results, and joins that check a side's size before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.sources.storage import new_work_dir, remove_own

BROADCAST_ROWS = 400_000
"""A side of a join is broadcast only when it was counted and has at most this many (narrow) rows."""


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH = 4 << 20
"""Rows go to Python in batches of at most about this size: each is held several times, by the executor and by a worker."""


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a fresh folder on shared storage and reads it back, which cuts its lineage."""
    return _written(df, new_work_dir(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` read back from ``path``; shuffle files that writing it took are freed at once, as nothing reads them again."""
    conf = df.sparkSession.conf
    settings = {FREE_SHUFFLES: "true", BATCH_BYTES: str(BATCH)}
    before = {name: conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Staged tables that are only needed until what follows from them is staged itself."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(self._spark, name)
        self._made.append(path)
        return _written(df, path)

    def clear(self, keep: int = 0) -> None:
        """Removes the tables staged here, but for the last ``keep``."""
        while len(self._made) > keep:
            remove_own(self._spark, self._made.pop(0))


def if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a staged table of narrow rows for broadcast when its counted size allows; else leaves it to shuffle."""
    return F.broadcast(df) if df.count() <= limit else df


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fixed quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
