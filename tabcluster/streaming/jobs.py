"""Streaming jobs over landed product records, raw CSV cells and the landing manifest.

Each ``run_*`` function starts a query on a streaming DataFrame. By default it processes everything
available (``availableNow``) and returns when done; calling it again with the same folders resumes from
the checkpoint. Given a ``trigger`` it keeps running and returns the query handle. Scoring in a stream uses no mean, since a stream has no whole batch: only complete rows are
scored and the others go to a quarantine.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcluster.functions.measures import is_complete, valid_or_null
from tabcluster.operators.typing import type_cells, typed_view
from tabcluster.schemas import FEATURES, ID
from tabcluster.sources.models import ClusterModel
from tabcluster.streaming.sinks import read_before, write_epoch

SCORED_ARRIVALS = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField(ID, T.LongType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)
CLUSTER_COUNTS = T.StructType([T.StructField("prediction", T.IntegerType()), T.StructField("rows", T.LongType())])
RUNNING_MEANS = T.StructType(
    [T.StructField("feature", T.StringType()), T.StructField("valid_cells", T.LongType()), T.StructField("mean", T.DoubleType())]
)
WINDOW_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("rows", T.LongType()),
    ]
)
BATCH_STATUS = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("claimed_rows", T.LongType()),
        T.StructField("attempts", T.LongType()),
    ]
)
TYPED_CELLS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField(ID, T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURES],
    ]
)
QUARANTINE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("bad_column", T.StringType()),
        T.StructField("bad_value", T.StringType()),
    ]
)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files arriving under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(writer, checkpoint: str, name: str, trigger: dict | None = None) -> StreamingQuery | None:
    """Starts the query. Without ``trigger`` it processes what is available and returns when done;
    with one (for example ``{"processingTime": "1 minute"}``) it keeps running and the query is returned.
    """
    # Query names must be unique among active queries, so two instances of one job can run side by side.
    writer = writer.option("checkpointLocation", checkpoint).queryName(f"{name}-{uuid.uuid4().hex[:8]}")
    if trigger:
        return writer.trigger(**trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"stream {name} failed: {failure}")
    return None


def _scored(stream: DataFrame, model: ClusterModel) -> DataFrame:
    index, _ = model.nearest()
    return stream.withColumn("prediction", index)


def run_score_arrivals(stream: DataFrame, model: ClusterModel, sink: str, quarantine: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery | None:
    """Scores complete arriving rows into ``sink`` and writes incomplete ones to ``quarantine``."""
    flagged = stream.withColumn("__complete", is_complete(model.features))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            good = _scored(batch.where("__complete"), model).select(*SCORED_ARRIVALS.names)
            write_epoch(good, sink, epoch_id)
            write_epoch(batch.where(~F.col("__complete")).drop("__complete"), quarantine, epoch_id)
        finally:
            batch.unpersist()

    return _run(flagged.writeStream.foreachBatch(publish), checkpoint, "score_arrivals", trigger=trigger)


def run_cluster_counts(stream: DataFrame, model: ClusterModel, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery | None:
    """Running count of complete arrivals per nearest cluster; each micro-batch publishes changed counts."""
    counts = _scored(stream.where(is_complete(model.features)), model).groupBy("prediction").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return _run(
        counts.writeStream.outputMode("update").foreachBatch(lambda b, e: write_epoch(b.select(*CLUSTER_COUNTS.names), sink, e)),
        checkpoint,
        "cluster_counts",
        trigger=trigger,
    )


def run_running_means(stream: DataFrame, sink: str, checkpoint: str, cols: Sequence[str] = FEATURES, trigger: dict | None = None) -> StreamingQuery | None:
    """Running count and mean of each feature's valid values; each micro-batch publishes all features."""
    sums = stream.agg(
        *[F.count(valid_or_null(c)).alias(f"{c}__n") for c in cols],
        *[F.sum(valid_or_null(c)).alias(f"{c}__s") for c in cols],
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        rows = [
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"{c}__n").cast("long").alias("valid_cells"),
                F.when(F.col(f"{c}__n") > 0, F.col(f"{c}__s") / F.col(f"{c}__n")).alias("mean"),
            )
            for c in cols
        ]
        write_epoch(batch.select(F.inline(F.array(*rows))), sink, epoch_id)

    return _run(sums.writeStream.outputMode("update").foreachBatch(publish), checkpoint, "running_means", trigger=trigger)


def run_cluster_counts_by_window(
    stream: DataFrame,
    model: ClusterModel,
    sink: str,
    checkpoint: str,
    window: str = "1 hour",
    delay: str = "1 day",
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Counts of complete arrivals per cluster in windows of observation time.

    The watermark trails the latest observation time by ``delay``; rows observed before it are dropped. A window's
    counts are written whenever they change, so open windows are reported too; read them with ``read_latest``.
    """
    counts = (
        _scored(stream.where(is_complete(model.features) & F.col("observed_at").isNotNull()), model)
        .withWatermark("observed_at", delay)
        .groupBy(F.window("observed_at", window), "prediction")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "prediction",
            "rows",
        )
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda b, e: write_epoch(b, sink, e))
    return _run(writer, checkpoint, "cluster_counts_by_window", trigger=trigger)


def run_dedupe_rows(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery | None:
    """Drops repeated landed lines (same batch_id and line_no), keeping one copy, however late a repeat arrives.

    A micro-batch is compared with the lines that earlier ones wrote for the same batches; a replayed micro-batch
    rewrites its own folder.
    """
    line = ["batch_id", "line_no"]

    def publish(batch: DataFrame, epoch_id: int) -> None:
        fresh = batch.dropDuplicates(line).alias("new")
        written = read_before(batch.sparkSession, sink, batch.schema, epoch_id).select(*line)
        written = written.join(batch.select("batch_id").distinct(), "batch_id", "left_semi").alias("old")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in line]
        write_epoch(fresh.join(written, same, "left_anti"), sink, epoch_id)

    return _run(stream.writeStream.foreachBatch(publish), checkpoint, "dedupe_rows", trigger=trigger)


def run_upsert_latest(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery | None:
    """Merges each micro-batch into the source table ``table`` by id so each id keeps its latest record.

    What is kept is a maximum per id, so the result does not depend on arrival order and a replayed micro-batch changes
    nothing.
    """
    from tabcluster.plans.landing import merge_latest

    return _run(stream.writeStream.foreachBatch(lambda batch, _: merge_latest(batch, table)), checkpoint, "upsert_latest", trigger=trigger)


def run_latest_batch_status(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery | None:
    """Per batch: the status, landing time and claim of its latest manifest row, and its attempts."""
    latest = stream.groupBy("batch_id").agg(
        F.max(F.struct("landed_at", "status", "claimed_rows")).alias("l"), F.count(F.lit(1)).alias("attempts")
    ).select(
        "batch_id",
        F.col("l.status").alias("status"),
        F.col("l.landed_at").alias("landed_at"),
        F.col("l.claimed_rows").alias("claimed_rows"),
        F.col("attempts").cast("long").alias("attempts"),
    )
    return _run(
        latest.writeStream.outputMode("update").foreachBatch(lambda b, e: write_epoch(b, sink, e)),
        checkpoint,
        "latest_batch_status",
        trigger=trigger,
    )


def run_type_raw_cells(stream: DataFrame, sink: str, quarantine: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery | None:
    """Types arriving raw cells; good rows go to ``sink`` and unparseable ones, with their reason, to ``quarantine``."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        typed = type_cells(batch).persist()
        try:
            good = typed_view(typed.where(~F.col("malformed")), ["source_file", "line_no"]).drop("malformed")
            write_epoch(good, sink, epoch_id)
            write_epoch(typed.where("malformed").select(*QUARANTINE.names), quarantine, epoch_id)
        finally:
            typed.unpersist()

    return _run(stream.writeStream.foreachBatch(publish), checkpoint, "type_raw_cells", trigger=trigger)
