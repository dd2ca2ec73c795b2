"""Scoring with a k-means model, model quality measures, and training.

Scoring is a projection with the centers as literals (see :mod:`tabcluster.functions.distance`): no
shuffle, no join and no Python worker, so it scales with the number of input partitions.

Training uses MLlib's distributed ``KMeans``. Refining a saved model runs Lloyd iterations as DataFrame
aggregates: each iteration is one pass with partial aggregation per cluster, and only k sums and counts
reach the driver. The silhouette uses the closed form of mean squared distances to a cluster,
``|x|^2 - 2 x.S_B/n_B + Q_B/n_B``, built from per-cluster sums, so it needs no pairs of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcluster.functions.distance import model_inputs
from tabcluster.functions.measures import is_complete
from tabcluster.schemas import FEATURES, PREDICTION
from tabcluster.sources.models import ClusterModel


# MLlib's row solver; its block solver fails when the data has fewer distinct points than k.
SOLVER = "row"
FIT_TASKS = 24
"""Fits run at once only while their passes have no more tasks than this together."""


def in_partitions(df: DataFrame, partitions: int | None) -> DataFrame:
    """``df`` dealt into ``partitions``, or as it is without a number.

    MLlib reads its input once per iteration and its result depends on how the rows are dealt, so the number is the
    caller's choice and never follows from the cluster.
    """
    return df if partitions is None else df.repartition(partitions)


def assign_clusters(df: DataFrame, model: ClusterModel, out: str = PREDICTION) -> DataFrame:
    """Adds the zero-based index of the nearest center (lowest index on exact ties) as INT."""
    index, _ = model.nearest()
    return df.withColumn(out, index)


def guard_vectors(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Fails the job on a row whose features hold NULL or NaN, as scoring a vector with either would."""
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.col(c).isNull() | F.isnan(F.col(c))
    return df.where(F.when(bad, F.raise_error(F.lit("a feature vector holds NULL or NaN"))).otherwise(F.lit(True)))


def assign_with_distance(df: DataFrame, model: ClusterModel, out: str = PREDICTION, dist: str = "distance") -> DataFrame:
    """Adds the nearest center and the Euclidean distance to it (in the model's space)."""
    index, best = model.nearest()
    return df.withColumns({out: index, dist: F.sqrt(best)})


def complete_rows(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Rows whose features are all present, not NaN, finite and at least zero."""
    return df.where(is_complete(cols))


def assemble_features(df: DataFrame, cols: Sequence[str] = FEATURES, out: str = "features") -> DataFrame:
    """Packs the features into one dense array column in the given order, failing on NULL or NaN."""
    return guard_vectors(df, cols).withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))


def within_cluster_cost(df: DataFrame, model: ClusterModel) -> DataFrame:
    """One row: rows and cost, the sum of squared distances to the nearest centers."""
    _, best = model.nearest()
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(best).alias("cost"))


def _model_space(df: DataFrame, model: ClusterModel, scaled: bool = True) -> tuple[DataFrame, list[str]]:
    """Projects rows to (c: nearest cluster, x0..xn: features, norm: squared norm).

    The cluster always comes from the model; the features are in model space when ``scaled``, otherwise
    as measured.
    """
    xs = model_inputs(model.features, model.model_scale() if scaled else None)
    index, _ = model.nearest()
    norm = xs[0] * xs[0]
    for x in xs[1:]:
        norm = norm + x * x
    names = [f"x{i}" for i in range(len(xs))]
    projected = df.select(index.alias("c"), *[x.alias(n) for x, n in zip(xs, names, strict=True)], norm.alias("norm"))
    return projected, names


def cluster_sums(df: DataFrame, model: ClusterModel, scaled: bool = True) -> list[tuple[int, int, list[float], float]]:
    """Per non-empty cluster: (index, rows, per-feature sums, sum of squared norms).

    Sums are in model space when ``scaled``, otherwise as measured. One pass with partial aggregation; at
    most k rows reach the driver.
    """
    projected, names = _model_space(df, model, scaled)
    rows = (
        projected.groupBy("c")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(n).alias(n) for n in names], F.sum("norm").alias("q"))
        .collect()
    )
    return sorted((r["c"], r["n"], [r[n] for n in names], r["q"]) for r in rows)


def silhouette(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Mean silhouette with squared Euclidean distance over the measured features, exact, from per-cluster sums.

    Rows belong to the cluster of their nearest center under the model (scaled if the model scales);
    distances between rows are taken on the features as measured.

    For a row x and a cluster B with n_B rows, feature sums S_B and summed squared norms Q_B, the total
    squared distance from x to B's rows is ``n_B |x|^2 - 2 x.S_B + Q_B``. Within x's own cluster A the row
    itself adds zero, so its mean distance to the other rows is that total over ``n_A - 1``. Two passes,
    each with partial aggregation; no pairs of rows are formed.
    """
    stats = cluster_sums(df, model, scaled=False)
    if len(stats) < 2:
        raise ValueError("the silhouette needs at least two non-empty clusters")
    projected, names = _model_space(df, model, scaled=False)
    # One constant array with a place for every cluster, so that the expressions stay the same for any k.
    kept = {c: (n, sums, q) for c, n, sums, q in stats}
    places = [kept.get(c, (0, [0.0] * len(names), 0.0)) for c in range(len(model.centers))]
    clusters = F.array(
        *[
            F.struct(
                F.lit(c).alias("c"),
                F.lit(float(n)).alias("n"),
                F.array(*[F.lit(float(v)) for v in sums]).alias("sums"),
                F.lit(float(q)).alias("q"),
            )
            for c, (n, sums, q) in enumerate(places)
        ]
    )

    def total_to(b: Column) -> Column:
        dot = F.col(names[0]) * b["sums"][0]
        for i, name in enumerate(names[1:], start=1):
            dot = dot + F.col(name) * b["sums"][i]
        return b["n"] * F.col("norm") - F.lit(2.0) * dot + b["q"]

    projected = projected.withColumn("home", F.get(clusters, F.col("c")))
    own_size = F.col("home.n")
    own = total_to(F.col("home")) / F.greatest(own_size - 1, F.lit(1.0))
    nearest_other = F.array_min(
        F.transform(clusters, lambda b: F.when((b["c"] != F.col("c")) & (b["n"] > 0), total_to(b) / b["n"]))
    )
    projected = projected.select(own_size.alias("own_size"), own.alias("own"), nearest_other.alias("nearest_other"))
    own_size, own, nearest_other = F.col("own_size"), F.col("own"), F.col("nearest_other")
    s = (
        F.when(own_size <= 1, F.lit(0.0))
        .when((own == 0) & (nearest_other == 0), F.lit(0.0))
        .otherwise((nearest_other - own) / F.greatest(own, nearest_other))
    )
    return projected.agg(F.avg(s).alias("silhouette")).withColumn("clusters", F.lit(len(stats)).cast("long"))


def fit_kmeans(
    df: DataFrame,
    cols: Sequence[str] = FEATURES,
    k: int = 5,
    seed: int = 123456,
    max_iter: int = 20,
    tol: float = 1e-4,
    scale: Sequence[float] | None = None,
    model_id: str = "trained",
    partitions: int | None = None,
):
    """Trains MLlib k-means on the (optionally scaled) features. Returns (ClusterModel, MLlib model)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    xs = model_inputs(cols, scale)
    vectors = in_partitions(df.select(array_to_vector(F.array(*xs)).alias("features")), partitions)
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", distanceMeasure="euclidean", solver=SOLVER)
    fitted = km.fit(vectors)
    centers = tuple(tuple(float(v) for v in c) for c in fitted.clusterCenters())
    model = ClusterModel(
        centers=centers,
        features=tuple(cols),
        scaling="std" if scale is not None else "none",
        scale=tuple(float(s) for s in scale) if scale is not None else None,
        model_id=model_id,
        params={"k": k, "seed": seed, "max_iter": max_iter, "tol": tol, "distance": "euclidean",
                "iterations": fitted.summary.numIter, "training_cost": fitted.summary.trainingCost},
    )
    return model, fitted


def cluster_sizes(df: DataFrame, model: ClusterModel) -> DataFrame:
    """(cluster, center, size) for every center, size being the rows nearest it (zero for empty clusters)."""
    spark = df.sparkSession
    index, _ = model.nearest()
    counts = df.select(index.alias("cluster")).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    centers = spark.createDataFrame(
        [(i, list(c)) for i, c in enumerate(model.centers)],
        T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("center", T.ArrayType(T.DoubleType()))]),
    )
    # counts holds one row per non-empty cluster, at most k rows, so broadcasting it is bounded.
    return (
        centers.join(F.broadcast(counts), "cluster", "left")
        .select("cluster", "center", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"))
    )


def refine_centers(df: DataFrame, model: ClusterModel, max_iter: int = 20, tol: float = 1e-4) -> tuple[ClusterModel, int]:
    """Lloyd iterations from the model's centers until no center moves more than ``tol`` (Euclidean).

    Each iteration assigns rows to the nearest current center and moves each center to the mean of its
    rows; a center without rows stays. Returns the refined model and the number of iterations run. The
    input is persisted for the duration, as every iteration reads it again.
    """
    xs = model_inputs(model.features, model.model_scale())
    points = df.select(*[x.alias(f"x{i}") for i, x in enumerate(xs)]).persist(StorageLevel.MEMORY_AND_DISK)
    cols = [f"x{i}" for i in range(len(xs))]
    current = model
    iterations = 0
    try:
        while iterations < max_iter:
            iterations += 1
            probe = ClusterModel(centers=current.centers, features=tuple(cols))
            index, _ = probe.nearest()
            rows = (
                points.select(index.alias("c"), *cols)
                .groupBy("c")
                .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols])
                .collect()
            )
            moved = {r["c"]: tuple(float(r[c]) for c in cols) for r in rows}
            new_centers = tuple(moved.get(i, old) for i, old in enumerate(current.centers))
            shift = max(
                sum((a - b) * (a - b) for a, b in zip(old, new, strict=True)) ** 0.5
                for old, new in zip(current.centers, new_centers, strict=True)
            )
            current = ClusterModel(
                centers=new_centers,
                features=model.features,
                scaling=model.scaling,
                scale=model.scale,
                model_id=model.model_id,
                params=dict(model.params),
            )
            if shift <= tol:
                break
    finally:
        points.unpersist()
    return current, iterations


def training_cost_by_k(
    spark: SparkSession,
    df: DataFrame,
    ks: Sequence[int],
    cols: Sequence[str] = FEATURES,
    seed: int = 123456,
    max_iter: int = 20,
    tol: float = 1e-4,
    parallelism: int = 3,
    partitions: int | None = None,
) -> DataFrame:
    """Trains one model per k on the same vectors and reports each model's cost.

    The vectors are dealt once and kept on disk; each fit decodes them once into memory for all its passes. The fits are
    independent: of small inputs up to ``parallelism`` run at once from a thread pool, as MLlib's cross-validation does,
    and of inputs whose passes fill the cluster one at a time, so that the memory holds one decoded copy.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    from pyspark.util import inheritable_thread_target

    dealt = in_partitions(df.select(array_to_vector(F.array(*[F.col(c) for c in cols])).alias("features")), partitions).persist(
        StorageLevel.DISK_ONLY
    )
    # MLlib decodes a persisted input anew in every pass, but keeps the vectors of any other, such as this filter's. The
    # filter drops nothing, as no vector is NULL.
    vectors = dealt.where(F.col("features").isNotNull())
    at_once = max(1, min(parallelism, len(ks), FIT_TASKS // (partitions or 1)))

    def fit(k: int) -> tuple[int, float, int, int]:
        fitted = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, solver=SOLVER).fit(vectors)
        return int(k), float(fitted.summary.trainingCost), int(fitted.summary.numIter), len(fitted.clusterCenters())

    try:
        with ThreadPoolExecutor(max_workers=at_once) as pool:
            out = list(pool.map(inheritable_thread_target(spark)(fit), ks))
    finally:
        dealt.unpersist()
    return spark.createDataFrame(out, "k int, cost double, iterations int, centers int")
