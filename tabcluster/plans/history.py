"""The history of products: every version of their measures, the time span it held and the cluster it gave.

Two tables keep it, split by a hash of the id: the landed rows seen so far, and the versions made of them. Merging
batches rewrites only the buckets of their products. A row that lands late can split an earlier version in two, or join
two of them, which the versions alone could not tell; so they are made anew from the rows of their bucket, and any order
of loading gives the same history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcluster.functions.measures import is_complete
from tabcluster.plans.common import BASE_MODEL, named_model
from tabcluster.plans.duckdb_sql import centers_cte, nearest_expr
from tabcluster.schemas import FEATURES, ID, PRODUCT_ROWS
from tabcluster.sources.models import ClusterModel
from tabcluster.sources.partitions import BUCKET, bucket_of, create_table, new_name, replace_buckets, write_buckets
from tabcluster.sources.storage import new_work_dir
from tabcluster.sources.tables import read_table

ORDER = ["loaded_at", "batch_id", "line_no"]
SEEN_ROWS = T.StructType([PRODUCT_ROWS[c] for c in (ID, *FEATURES, *ORDER)])
VERSIONS = T.StructType(
    [
        T.StructField(ID, T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURES],
        T.StructField("prediction", T.IntegerType()),
    ]
)


def same_measures(before: str) -> Column:
    """Whether the features equal those whose names have the prefix ``before``; NULL equals NULL and NaN equals NaN."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{before}{c}")) for c in FEATURES])


def versions(rows: DataFrame, model: ClusterModel) -> DataFrame:
    """The versions of each product in ``rows``, which hold no copies and no NULL ids.

    A version starts wherever a feature differs from the product's row before; NULL equals NULL and NaN equals NaN. Rows
    are cut into ranges of id and time, so one product with very many rows is no task of its own. Versions are found
    range by range; only products at the edge of a range need those of the ranges beside it, a few rows for each.
    """
    spark = rows.sparkSession
    at = F.monotonically_increasing_id()
    ranges = rows.repartitionByRange(ID, *ORDER).sortWithinPartitions(ID, *ORDER).select(ID, "loaded_at", *FEATURES, at.alias("at"))
    in_range = Window.partitionBy("range", ID).orderBy("at")
    marked = ranges.withColumn("range", F.shiftright("at", 33)).withColumns(
        {"row": F.row_number().over(in_range), **{f"before_{c}": F.lag(c).over(in_range) for c in FEATURES}}
    )
    starts = marked.where((F.col("row") == 1) | ~same_measures("before_")).select(
        "range", ID, "loaded_at", *FEATURES, F.row_number().over(in_range).cast("long").alias("nth"), F.lead("loaded_at").over(in_range).alias("next")
    )
    folder = new_work_dir(spark, "version-starts")
    starts.write.parquet(folder)
    starts = spark.read.schema(starts.schema).parquet(folder)
    # At most two rows a range: the products at its edges.
    found = starts.join(F.broadcast(beside(starts)), ["range", ID], "left").withColumn("continues", F.coalesce("continues", F.lit(0)))
    return found.where((F.col("nth") > 1) | (F.col("continues") == 0)).select(
        ID,
        (F.col("nth") - F.col("continues") + F.coalesce("earlier", F.lit(0))).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.coalesce("next", "later").alias("valid_to"),
        *FEATURES,
        F.when(is_complete(FEATURES), model.nearest()[0]).alias("prediction"),
    )


def beside(starts: DataFrame) -> DataFrame:
    """What a product at the edge of a range takes from the ranges beside it.

    ``continues`` is 1 if its first version here began before, ``earlier`` counts the versions that began before, and
    ``later`` is when the next one after this range begins.
    """
    edges = starts.groupBy("range").agg(F.max(ID).alias(ID)).select(ID).distinct()
    ends = {f"{end}_{c}": how(c, "nth") for end, how in (("first", F.min_by), ("last", F.max_by)) for c in FEATURES}
    parts = starts.join(F.broadcast(edges), ID).groupBy("range", ID).agg(
        F.max("nth").alias("n"),
        F.min("loaded_at").alias("first_at"),
        F.min("next").alias("second_at"),
        *[how.alias(name) for name, how in ends.items()],
    )
    by_range = Window.partitionBy(ID).orderBy("range")
    parts = parts.select(
        "range", ID, "n", "first_at", "second_at", F.lag("n").over(by_range).isNotNull().alias("has_before"),
        *[F.col(f"first_{c}").alias(c) for c in FEATURES], *[F.lag(f"last_{c}").over(by_range).alias(f"before_{c}") for c in FEATURES],
    )
    parts = parts.withColumn("continues", (F.col("has_before") & same_measures("before_")).cast("int"))
    begins = F.when(F.col("continues") == 1, F.col("second_at")).otherwise(F.col("first_at"))
    before = by_range.rowsBetween(Window.unboundedPreceding, -1)
    after = by_range.rowsBetween(1, Window.unboundedFollowing)
    return parts.select(
        "range", ID, "continues", F.sum(F.col("n") - F.col("continues")).over(before).alias("earlier"), F.min(begins).over(after).alias("later")
    )


def create_history(spark: SparkSession, name: str) -> tuple[str, str]:
    """The tables of the rows seen and of the versions, created if absent."""
    return create_table(spark, f"{name}_rows", SEEN_ROWS, BUCKET), create_table(spark, f"{name}_versions", VERSIONS, BUCKET)


def merge_history(batches: DataFrame, name: str, model: ClusterModel) -> None:
    """Merges landed batches into the history ``name``; merging them again, or in another order, changes nothing.

    Rows without an id are left out, and rows equal in batch_id and line_no are copies. After a stop, merging the same
    batches again completes what was begun. Buckets without new rows keep the predictions of the model they had.
    """
    spark = batches.sparkSession
    seen, history = create_history(spark, name)
    arrived = batches.where(F.col(ID).isNotNull()).select(*SEEN_ROWS.names, bucket_of(ID).alias(BUCKET))
    folder, buckets = write_buckets(arrived, "arrived-rows")
    if not buckets:
        return
    arrived = spark.read.schema(arrived.schema).parquet(folder)
    known = spark.table(seen).where(F.col(BUCKET).isin(buckets))
    replace_buckets(known.unionByName(arrived).dropDuplicates(["batch_id", "line_no"]), seen, buckets)
    found = versions(spark.table(seen).where(F.col(BUCKET).isin(buckets)), model)
    replace_buckets(found.withColumn(BUCKET, bucket_of(ID)), history, buckets)


def build_product_history(spark: SparkSession, data_dir: str, model_id: str = BASE_MODEL) -> DataFrame:
    """Every version of every product's measures, with its time span and cluster."""
    name = new_name("product_history")
    merge_history(read_table(spark, data_dir, "nutrient_rows", SEEN_ROWS.names), name, named_model(spark, data_dir, model_id))
    return spark.table(f"{name}_versions").drop(BUCKET)


_DIFFERS = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER o" for c in FEATURES)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}) AND {c} >= 0 AND {c} < 'inf'::DOUBLE" for c in FEATURES)

BUILD_PRODUCT_HISTORY_SQL = (
    f"WITH {centers_cte('km-base-v1')}, seen AS (SELECT DISTINCT id, loaded_at, batch_id, line_no, {', '.join(FEATURES)} "
    "FROM nutrient_rows WHERE id IS NOT NULL), "
    f"marked AS (SELECT *, row_number() OVER o = 1 OR {_DIFFERS} AS starts FROM seen "
    "WINDOW o AS (PARTITION BY id ORDER BY loaded_at, batch_id, line_no)) "
    "SELECT id, row_number() OVER o AS version, loaded_at AS valid_from, lead(loaded_at) OVER o AS valid_to, "
    f"{', '.join(FEATURES)}, CASE WHEN {_COMPLETE} THEN {nearest_expr()} END AS prediction FROM marked, cs WHERE starts "
    "WINDOW o AS (PARTITION BY id ORDER BY loaded_at, batch_id, line_no)"
)
