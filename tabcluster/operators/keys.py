"""Keys on landed rows: duplicate copies, key violations, latest record per key and new ids.

Every operator here is an aggregate with partial aggregation before its exchange, so a key holding a large
share of the rows is pre-combined on each map task instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Keeps one row per ``row_key`` value. Rows equal in ``row_key`` must be whole copies of each other."""
    return df.dropDuplicates(list(row_key))


def key_violations(df: DataFrame, key: str, row_key: Sequence[str]) -> DataFrame:
    """Key values that are NULL or held by more than one row.

    ``row_count`` counts rows (copies separately); ``distinct_rows`` counts different whole rows, where rows
    equal in ``row_key`` are copies. Two aggregates: first by (key, row_key), then by key.
    """
    per_row = df.groupBy(key, *row_key).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(key).agg(
        F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
        key, F.col("row_count").cast("long"), F.col("distinct_rows").cast("long")
    )


def latest_by_key(df: DataFrame, key: str, order: Sequence[str], drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the row greatest in ``order`` (compared left to right), all columns unchanged.

    Implemented as ``max(struct(order..., row))`` per key, a declarative aggregate that Spark combines on the
    map side, so a hot key never gathers its rows in one task.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    src = df.where(F.col(key).isNotNull()) if drop_null_keys else df
    best = src.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("__best"))
    return best.select(key, *[F.col(f"__best.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)


def number_rows(df: DataFrame, order: Sequence[str], work_dir: str, start: int = 1, out: str = "row_number") -> DataFrame:
    """Numbers rows ``start, start+1, ...`` in ``order`` without gathering them in one task.

    Rows are range-partitioned on ``order`` and sorted within partitions, then written to ``work_dir`` (a
    fresh folder) so
    that recomputation after a lost executor cannot change the partition boundaries. Each partition's row
    count (one small row per partition) gives its offset, and a row's number is its offset plus its position
    in the partition. Rows equal in ``order`` get distinct numbers in an unspecified order, and a row-unique
    tiebreak spreads a large group of equal keys over several range partitions.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # A row-unique last sort key lets the range partitioner split a large group of equal keys.
    keys = [*order, "__tie"]
    sorted_rows = (
        df.withColumn("__tie", F.monotonically_increasing_id())
        .repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .drop("__tie")
    )
    sorted_rows.withColumn("__part", F.spark_partition_id()).withColumn(
        "__pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    ).write.mode("errorifexists").parquet(work_dir)
    staged = spark.read.parquet(work_dir)
    counts = staged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("__part", "__offset")
    # offsets holds one row per range partition (``parts`` rows at most), so broadcasting it is bounded.
    return (
        staged.join(F.broadcast(offsets), "__part")
        .withColumn(out, F.lit(start) + F.col("__offset") + F.col("__pos"))
        .drop("__part", "__pos", "__offset")
    )
