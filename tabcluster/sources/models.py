"""Cluster models: loading them from the model tables, checking their shape, saving and loading them.

A model is its centers, the feature order of their axes and an optional scaler (``scaling = 'std'`` with
one divisor per feature). Only centers and model parameters reach the driver; they are a few numbers per
cluster and the number of clusters is checked before anything is collected.

Saved models use MLlib's ``KMeansModel`` layout (``metadata/`` and ``data/``), so ``KMeansModel.load``
reads them, plus a ``tabcluster/`` folder holding the feature order and the scaler that MLlib does not
record. A bare MLlib folder without it loads with the default features and no scaler.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcluster.functions.distance import nearest
from tabcluster.sources import storage
from tabcluster.schemas import FEATURES


MODEL_CLASS = "org.apache.spark.ml.clustering.KMeansModel"


@dataclass(frozen=True)
class ClusterModel:
    """A k-means model: centers in model space, their feature order and an optional per-feature scale."""

    centers: tuple[tuple[float, ...], ...]
    features: tuple[str, ...] = FEATURES
    scaling: str = "none"
    scale: tuple[float, ...] | None = None
    model_id: str = "model"
    params: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.centers)

    def model_scale(self) -> tuple[float, ...] | None:
        return self.scale if self.scaling == "std" else None

    def nearest(self):
        """(prediction, squared distance) expressions for rows holding the model's feature columns."""
        return nearest(self.features, self.centers, self.model_scale())

    def centers_in_measured_units(self) -> tuple[tuple[float, ...], ...]:
        """The centers multiplied back by the scale, for comparison with unscaled data."""
        s = self.model_scale()
        if s is None:
            return self.centers
        return tuple(tuple(v * d for v, d in zip(c, s, strict=True)) for c in self.centers)


class ModelError(ValueError):
    """A saved model is missing or has an inconsistent shape."""


def load_from_tables(models: DataFrame, centers: DataFrame, model_id: str) -> ClusterModel:
    """Loads one model from the model and center tables, failing on any inconsistency.

    Checks: the model exists once; it has exactly ``k`` centers; cluster indexes are 0..k-1, each once; every
    center has one value per feature; a 'std' model has one scale per feature.
    """
    rows = models.where(F.col("model_id") == model_id).limit(2).collect()
    if not rows:
        raise ModelError(f"model {model_id!r} not found")
    if len(rows) > 1:
        raise ModelError(f"model {model_id!r} is declared more than once")
    meta = rows[0]
    k = int(meta["k"])
    if k < 1:
        raise ModelError(f"model {model_id!r} declares k={k}")
    features = tuple(meta["features"] or ())
    got = (
        centers.where(F.col("model_id") == model_id)
        .select("cluster", "center")
        .limit(k + 1)
        .collect()
    )
    if len(got) != k:
        raise ModelError(f"model {model_id!r} has {len(got) if len(got) <= k else 'more than ' + str(k)} centers, expected {k}")
    by_index: dict[int, tuple[float, ...]] = {}
    for r in got:
        idx = r["cluster"]
        if idx is None or not 0 <= idx < k or idx in by_index:
            raise ModelError(f"model {model_id!r} has a cluster index out of range or repeated: {idx}")
        center = r["center"]
        if center is None or len(center) != len(features) or any(v is None for v in center):
            raise ModelError(f"model {model_id!r}: center {idx} does not have one value per feature")
        by_index[idx] = tuple(float(v) for v in center)
    scaling = meta["scaling"] or "none"
    scale = meta["scale"]
    if scaling == "std":
        if scale is None or len(scale) != len(features) or any(v is None for v in scale):
            raise ModelError(f"model {model_id!r}: scale missing or wrong length")
        scale = tuple(float(v) for v in scale)
    elif scaling == "none":
        scale = None
    else:
        raise ModelError(f"model {model_id!r}: unknown scaling {scaling!r}")
    if (meta["distance"] or "euclidean") != "euclidean":
        raise ModelError(f"model {model_id!r}: only euclidean distance is supported")
    params = {
        "k": k,
        "seed": meta["seed"],
        "max_iter": meta["max_iter"],
        "tol": meta["tol"],
        "distance": meta["distance"],
    }
    return ClusterModel(
        centers=tuple(by_index[i] for i in range(k)),
        features=features,
        scaling=scaling,
        scale=scale,
        model_id=model_id,
        params=params,
    )


_SIDECAR = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("scaling", T.StringType()),
        T.StructField("scale", T.ArrayType(T.DoubleType())),
        T.StructField("params", T.StringType()),
    ]
)


def _write_sidecar(spark: SparkSession, model: ClusterModel, path: str) -> None:
    row = (model.model_id, list(model.features), model.scaling, list(model.scale) if model.scale else None, json.dumps(model.params, default=str))
    spark.createDataFrame([row], _SIDECAR).coalesce(1).write.mode("overwrite").parquet(f"{path}/tabcluster")


def save_model(spark: SparkSession, model: ClusterModel, path: str) -> None:
    """Writes ``model`` to ``path`` in MLlib's KMeansModel layout, replacing what was there."""
    from pyspark.ml.functions import array_to_vector

    params = model.params
    param_map = {"k": model.k, "featuresCol": "features", "predictionCol": "prediction", "distanceMeasure": "euclidean"}
    if params.get("seed") is not None:
        param_map["seed"] = int(params["seed"])
    if params.get("max_iter") is not None:
        param_map["maxIter"] = int(params["max_iter"])
    if params.get("tol") is not None:
        param_map["tol"] = float(params["tol"])
    metadata = {
        "class": MODEL_CLASS,
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": f"KMeans_{uuid.uuid4().hex[:12]}",
        "paramMap": param_map,
        "defaultParamMap": {},
    }
    spark.createDataFrame([(json.dumps(metadata),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/metadata"
    )
    data = spark.createDataFrame(
        [(i, list(c)) for i, c in enumerate(model.centers)], "clusterIdx int, center array<double>"
    ).select("clusterIdx", array_to_vector("center").alias("clusterCenter"))
    data.coalesce(1).write.mode("overwrite").parquet(f"{path}/data")
    _write_sidecar(spark, model, path)


def save_mllib_model(spark: SparkSession, mllib_model, model: ClusterModel, path: str) -> None:
    """Saves a model trained by MLlib with its own writer, plus the feature order and scaler."""
    mllib_model.write().overwrite().save(path)
    _write_sidecar(spark, model, path)


def load_model(spark: SparkSession, path: str) -> ClusterModel:
    """Loads a model folder with MLlib's reader; numbering is kept exactly as saved."""
    from pyspark.ml.clustering import KMeansModel

    loaded = KMeansModel.load(path)
    centers = tuple(tuple(float(v) for v in c) for c in loaded.clusterCenters())
    side = []
    if storage.exists(spark, f"{path}/tabcluster"):
        side = spark.read.parquet(f"{path}/tabcluster").limit(1).collect()
    model = ClusterModel(centers=centers)
    if side:
        s = side[0]
        model = replace(
            model,
            model_id=s["model_id"],
            features=tuple(s["features"]),
            scaling=s["scaling"],
            scale=tuple(s["scale"]) if s["scale"] is not None else None,
            params=json.loads(s["params"]) if s["params"] else {},
        )
    if any(len(c) != len(model.features) for c in centers):
        raise ModelError(f"model at {path!r}: centers do not match its features")
    return model


def save_scale(spark: SparkSession, path: str, scale: dict[str, float]) -> None:
    """Writes the divisor of each feature to the new folder ``path``, as a scaled model's row holds them."""
    row = (list(scale), [float(v) for v in scale.values()])
    spark.createDataFrame([row], "features array<string>, scale array<double>").write.parquet(path)


def load_scale(spark: SparkSession, path: str) -> dict[str, float]:
    """The divisors that :func:`save_scale` wrote."""
    row = spark.read.parquet(path).first()
    return dict(zip(row.features, row.scale, strict=True))
