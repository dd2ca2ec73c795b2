"""Model loading, validation, saving in MLlib's layout and training laws."""

import itertools
import math
import os
import random
import tempfile

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcluster.operators.cluster import cluster_sizes, fit_kmeans, training_cost_by_k
from tabcluster.sources.models import ClusterModel, ModelError, load_from_tables, load_model, save_model
from tabcluster.schemas import FEATURES

MODELS = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("tol", T.DoubleType()),
        T.StructField("distance", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("scaling", T.StringType()),
        T.StructField("scale", T.ArrayType(T.DoubleType())),
    ]
)
CENTERS = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
    ]
)
F5 = list(FEATURES)


def _model_row(mid, k, scaling="none", scale=None, features=F5):
    import datetime as dt

    return (mid, dt.datetime(2024, 1, 1), k, 1, 20, 1e-4, "euclidean", features, scaling, scale)


def _tables(spark):
    # Broken model tables made up for the test: one model per failed check.
    models = [
        _model_row("ok", 2),
        _model_row("few", 3),
        _model_row("dup", 2),
        _model_row("short", 2),
        _model_row("noscale", 2, "std", None),
        _model_row("extra", 2, "none", [1.0] * 5),
    ]
    c = [1.0] * 5
    centers = [
        ("ok", 0, c), ("ok", 1, c),
        ("few", 0, c), ("few", 1, c),
        ("dup", 0, c), ("dup", 0, c),
        ("short", 0, c), ("short", 1, [1.0]),
        ("noscale", 0, c), ("noscale", 1, c),
        ("extra", 0, c), ("extra", 1, c),
        ("orphan", 0, c),
    ]
    return spark.createDataFrame(models, MODELS), spark.createDataFrame(centers, CENTERS)


@pytest.mark.parametrize("mid", ["few", "dup", "short", "noscale", "orphan", "absent"])
def test_loading_a_broken_model_fails(spark, mid):
    models, centers = _tables(spark)
    with pytest.raises(ModelError):
        load_from_tables(models, centers, mid)


def test_save_then_mllib_load_keeps_numbering(spark):
    from pyspark.ml.clustering import KMeansModel

    model = ClusterModel(
        centers=((3.0, 1.0, 0.0, 0.0, 2.0), (1.0, 2.0, 3.0, 4.0, 5.0), (0.5, 0.0, 0.0, 9.0, 1.0)),
        scaling="std",
        scale=(2.0, 1.0, 1.0, 1.0, 4.0),
        model_id="m",
        params={"k": 3, "seed": 7, "max_iter": 20, "tol": 1e-4},
    )
    path = os.path.join(tempfile.mkdtemp(prefix="tabcluster-test-"), "model")
    save_model(spark, model, path)
    assert [tuple(c) for c in KMeansModel.load(path).clusterCenters()] == list(model.centers)
    back = load_model(spark, path)
    assert back.centers == model.centers and back.scale == model.scale and back.features == FEATURES


def test_training_laws(spark):
    rows = [(float(i % 3) * 10, 1.0, 2.0, 0.0, float(i % 2)) for i in range(60)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURES))
    model, _ = fit_kmeans(df, FEATURES, k=5, seed=123456)
    sizes = cluster_sizes(df, model).collect()
    assert len(sizes) <= 5 and sum(r.size for r in sizes) == 60
    few = spark.createDataFrame(rows[:3], df.schema)
    small, _ = fit_kmeans(few, FEATURES, k=5)
    assert small.k == 3


def test_a_bare_mllib_folder_loads_with_the_default_features(spark):
    from pyspark.ml.functions import array_to_vector

    rows = [(float(i % 4), 1.0, 2.0, 3.0, float(i % 2)) for i in range(20)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURES))
    fitted = KMeans(k=2, seed=3, solver="row").fit(df.select(array_to_vector(F.array(*FEATURES)).alias("features")))
    path = os.path.join(tempfile.mkdtemp(prefix="tabcluster-test-"), "plain")
    fitted.write().save(path)
    model = load_model(spark, path)
    assert model.features == FEATURES and model.scaling == "none" and model.scale is None
    assert [list(c) for c in model.centers] == [list(c) for c in fitted.clusterCenters()]


def test_each_fit_keeps_its_own_decoded_vectors(spark, monkeypatch):
    """MLlib decodes an input that is persisted anew in every pass, so none may reach it."""
    levels, fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, vectors: levels.append(vectors.storageLevel) or fit(self, vectors))
    points = spark.range(60).select(*[(F.col("id") % 6 * (i + 1)).cast("double").alias(c) for i, c in enumerate(FEATURES)])
    out = training_cost_by_k(spark, points, (2, 6), partitions=2).collect()
    assert [(level.useMemory, level.useDisk) for level in levels] == [(False, False)] * 2
    assert [(r["k"], r["centers"]) for r in out] == [(2, 2), (6, 6)] and out[0]["cost"] > out[1]["cost"]
