"""Cleaning and scoring landed batches as a stream, each with its own means, while its rows still arrive.

Only rows with a missing measure depend on their batch's means. All others are scored once, when they arrive. Of the rest,
each micro-batch scores those of the batches that it brings rows for, with the means over all that has arrived, and this
replaces what earlier micro-batches gave for them. A batch is held back while a feature has no valid value in it; it has
no complete row then either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabcluster.functions.measures import any_needs_repair, null_if_negative, valid_or_null
from tabcluster.operators.clean import fill_missing
from tabcluster.operators.cluster import assign_clusters
from tabcluster.schemas import FEATURES, ID, PRODUCT_ROWS
from tabcluster.sources.models import ClusterModel
from tabcluster.streaming.jobs import SCORED_ARRIVALS, _run
from tabcluster.streaming.sinks import EPOCH, read_before, read_rows, with_epochs, write_epoch

_ROWS = T.StructType([PRODUCT_ROWS[c] for c in ("batch_id", "line_no", ID, *FEATURES)])
_SUMS = T.StructType(
    [
        PRODUCT_ROWS["batch_id"],
        *[T.StructField(f"sum_{c}", T.DoubleType()) for c in FEATURES],
        *[T.StructField(f"n_{c}", T.LongType()) for c in FEATURES],
    ]
)
_STATE = T.StructType([PRODUCT_ROWS["batch_id"], T.StructField("without", T.ArrayType(T.StringType()))])


def run_clean_and_score_batches(
    stream: DataFrame, model: ClusterModel, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery | None:
    """Scores the rows of every batch in ``stream``; read the results with :func:`predictions` and :func:`held_back`.

    Neither the order of arrivals nor how a batch is split between them matters. A replayed micro-batch rewrites its own
    folders. Every row has a ``batch_id``.
    """

    def publish(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*_ROWS.names).persist()
        try:
            complete = ~any_needs_repair(FEATURES)
            write_epoch(assign_clusters(rows.where(complete), model).select(*SCORED_ARRIVALS.names), f"{sink}/complete", epoch)
            write_epoch(rows.where(~complete), f"{sink}/incomplete", epoch)
            valid = {c: valid_or_null(c) for c in FEATURES}
            sums = [F.sum(v).alias(f"sum_{c}") for c, v in valid.items()] + [F.count(v).alias(f"n_{c}") for c, v in valid.items()]
            write_epoch(rows.groupBy("batch_id").agg(*sums), f"{sink}/sums", epoch)
            here = rows.select("batch_id").distinct()
            so_far = lambda name, schema: read_before(spark, f"{sink}/{name}", schema, epoch + 1).join(here, "batch_id", "left_semi")
            means = so_far("sums", _SUMS).groupBy("batch_id").agg(
                *[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(f"mean_{c}") for c in FEATURES]
            )
            without = F.filter(F.array(*[F.when(F.col(f"mean_{c}").isNull(), F.lit(c)) for c in FEATURES]), lambda c: c.isNotNull())
            write_epoch(means.select("batch_id", without.alias("without")), f"{sink}/state", epoch)
            filled = so_far("incomplete", _ROWS).join(means.where(F.size(without) == 0), "batch_id")
            filled = filled.withColumns({c: null_if_negative(c) for c in FEATURES})
            filled = filled.withColumns({c: fill_missing(c, F.col(f"mean_{c}")) for c in FEATURES})
            write_epoch(assign_clusters(filled, model).select(*SCORED_ARRIVALS.names), f"{sink}/filled", epoch)
        finally:
            rows.unpersist()

    return _run(stream.writeStream.foreachBatch(publish), checkpoint, "clean_and_score_batches", trigger=trigger)


def _latest_state(spark: SparkSession, sink: str) -> DataFrame:
    return with_epochs(spark, f"{sink}/state", _STATE).groupBy("batch_id").agg(F.max(F.struct(EPOCH, "without")).alias("latest"))


def predictions(spark: SparkSession, sink: str) -> DataFrame:
    """One row for each row of the batches that are not held back: ``batch_id``, ``line_no``, ``id``, ``prediction``."""
    latest = _latest_state(spark, sink).select("batch_id", f"latest.{EPOCH}")
    filled = with_epochs(spark, f"{sink}/filled", SCORED_ARRIVALS).join(latest, ["batch_id", EPOCH], "left_semi")
    return read_rows(spark, f"{sink}/complete", SCORED_ARRIVALS).unionByName(filled.drop(EPOCH))


def held_back(spark: SparkSession, sink: str) -> DataFrame:
    """(``batch_id``, ``feature``) for each feature without a valid value, which keeps its batch from being scored."""
    return _latest_state(spark, sink).select("batch_id", F.explode("latest.without").alias("feature"))
