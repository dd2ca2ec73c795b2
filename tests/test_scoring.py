"""Nearest-center scoring, distances and model quality measures against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabcluster.operators.cluster import (
    assemble_features,
    assign_clusters,
    assign_with_distance,
    refine_centers,
    silhouette,
    within_cluster_cost,
)
from tabcluster.sources.models import ClusterModel


def test_exact_tie_goes_to_the_lowest_index(spark):
    model = ClusterModel(centers=((2.0,), (0.0,)), features=("x",))
    df = spark.createDataFrame([(1.0,)], "x double")
    assert assign_clusters(df, model).first().prediction == 0


def test_matches_brute_force_on_random_points(spark):
    rng = random.Random(7)
    centers = tuple(tuple(rng.uniform(0, 10) for _ in range(3)) for _ in range(6))
    pts = [tuple(rng.uniform(0, 10) for _ in range(3)) for _ in range(300)]
    model = ClusterModel(centers=centers, features=("a", "b", "c"))
    out = assign_with_distance(spark.createDataFrame(pts, "a double, b double, c double"), model).collect()
    for r in out:
        d = [sum((x - c) ** 2 for x, c in zip((r.a, r.b, r.c), ctr)) for ctr in centers]
        assert r.prediction == int(np.argmin(d))
        assert r.distance == pytest.approx(math.sqrt(min(d)))


def test_wide_models_use_the_array_path_with_the_same_answer(spark):
    rng = random.Random(3)
    dims = 64
    centers = tuple(tuple(rng.uniform(-1, 1) for _ in range(dims)) for _ in range(10))
    pts = [tuple(rng.uniform(-1, 1) for _ in range(dims)) for _ in range(50)]
    cols = tuple(f"f{i}" for i in range(dims))
    df = spark.createDataFrame(pts, ", ".join(f"{c} double" for c in cols))
    got = [r.prediction for r in assign_clusters(df, ClusterModel(centers=centers, features=cols)).collect()]
    want = [int(np.argmin([sum((x - c) ** 2 for x, c in zip(p, ctr)) for ctr in centers])) for p in pts]
    assert got == want


def test_scaled_model_divides_before_distances(spark):
    model = ClusterModel(centers=((0.0,), (1.0,)), features=("x",), scaling="std", scale=(10.0,))
    df = spark.createDataFrame([(4.0,), (6.0,)], "x double")
    assert [r.prediction for r in assign_clusters(df, model).collect()] == [0, 1]


def test_matches_mllib_transform(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    rng = random.Random(11)
    pts = [(float(rng.randint(0, 50)), float(rng.randint(0, 50))) for _ in range(200)]
    df = spark.createDataFrame(pts, "a double, b double")
    fitted = KMeans(k=4, seed=1).fit(df.select(array_to_vector(F.array("a", "b")).alias("features")))
    model = ClusterModel(centers=tuple(tuple(c) for c in fitted.clusterCenters()), features=("a", "b"))
    mine = [r.prediction for r in assign_clusters(df, model).collect()]
    theirs = [r.prediction for r in fitted.transform(df.select("a", "b", array_to_vector(F.array("a", "b")).alias("features"))).collect()]
    assert mine == theirs


@pytest.mark.parametrize("bad", [(float("nan"), 1.0), (None, 1.0)])
def test_vectors_with_nan_or_null_fail(spark, bad):
    df = spark.createDataFrame([bad], "a double, b double")
    with pytest.raises(Exception, match="NULL or NaN"):
        assemble_features(df, ["a", "b"]).collect()


def _blobs(spark, n=120, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cx = [0.0, 10.0, 20.0][i % 3]
        rows.append((cx + rng.gauss(0, 1), rng.gauss(0, 1)))
    rows += [rows[0], rows[0]]  # exact copies count separately
    return rows, spark.createDataFrame(rows, "a double, b double")


def test_silhouette_equals_pairwise_definition(spark):
    rows, df = _blobs(spark)
    model = ClusterModel(centers=((0.0, 0.0), (10.0, 0.0), (20.0, 0.0)), features=("a", "b"))
    got = silhouette(df, model).first()
    pts = np.array(rows)
    labels = np.argmin(((pts[:, None, :] - np.array(model.centers)[None]) ** 2).sum(-1), axis=1)
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(pts)):
        own = labels == labels[i]
        n_own = own.sum()
        a = d[i, own].sum() / (n_own - 1) if n_own > 1 else 0.0
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if n_own <= 1 else (0.0 if a == 0 and b == 0 else (b - a) / max(a, b)))
    assert got.clusters == 3
    assert got.silhouette == pytest.approx(float(np.mean(s)), rel=1e-9)


def test_cost_and_refinement_match_numpy_lloyd(spark):
    rows, df = _blobs(spark)
    start = ClusterModel(centers=((1.0, 1.0), (9.0, -1.0), (25.0, 2.0)), features=("a", "b"))
    cost = within_cluster_cost(df, start).first()
    pts = np.array(rows)
    d0 = ((pts[:, None, :] - np.array(start.centers)[None]) ** 2).sum(-1)
    assert cost.rows == len(rows) and cost.cost == pytest.approx(d0.min(1).sum())
    refined, iterations = refine_centers(df, start, max_iter=20, tol=1e-4)
    centers = np.array(start.centers)
    for it in range(1, 21):
        lab = np.argmin(((pts[:, None, :] - centers[None]) ** 2).sum(-1), axis=1)
        new = np.array([pts[lab == j].mean(0) if (lab == j).any() else centers[j] for j in range(len(centers))])
        shift = np.sqrt(((new - centers) ** 2).sum(1)).max()
        centers = new
        if shift <= 1e-4:
            break
    assert iterations == it
    assert np.allclose(np.array(refined.centers), centers)


def test_silhouette_of_a_scaled_model_measures_unscaled_distances(spark):
    rows, df = _blobs(spark)
    scaled = ClusterModel(centers=((0.0, 0.0), (1.0, 0.0), (2.0, 0.0)), features=("a", "b"), scaling="std", scale=(10.0, 1.0))
    plain = ClusterModel(centers=((0.0, 0.0), (10.0, 0.0), (20.0, 0.0)), features=("a", "b"))
    assert [r.prediction for r in assign_clusters(df, scaled).collect()] == [r.prediction for r in assign_clusters(df, plain).collect()]
    assert silhouette(df, scaled).first().silhouette == pytest.approx(silhouette(df, plain).first().silhouette, rel=1e-12)
