"""File-system helpers on Hadoop paths, so the same code works on local disk, HDFS or object stores.

Jobs that write intermediate or published output put it under the cluster's shared folder, the one named
by ``spark.checkpoint.dir``. Only when that setting is missing and Spark runs in local mode is a private
temporary folder created; on a cluster a missing setting is an error, because machine-local folders are
not visible to other executors and do not survive their loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and work output."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tabcluster-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir must name a shared folder before running jobs on a cluster")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder. It outlives the call, as lazy results read from it."""
    return f"{shared_dir(spark)}/tabcluster/{name}-{uuid.uuid4().hex}"


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` (scheme, authority and absolute path)."""
    fs, p = _hadoop(spark, path)
    return str(fs.makeQualified(p).toUri().normalize()).rstrip("/")


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path equals or contains the other."""
    qa, qb = qualify(spark, a) + "/", qualify(spark, b) + "/"
    return qa.startswith(qb) or qb.startswith(qa)


def refuse_overlap(spark: SparkSession, destination: str, sources: list[str] | tuple[str, ...]) -> None:
    """Raises before anything is deleted when ``destination`` overlaps any source path."""
    for src in sources:
        if src and overlaps(spark, destination, src):
            raise ValueError(f"destination {destination!r} overlaps input {src!r}; refusing to replace it")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _hadoop(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def make_dirs(spark: SparkSession, path: str) -> None:
    """Creates ``path`` and its parents when missing."""
    fs, p = _hadoop(spark, path)
    fs.mkdirs(p)


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a work folder that the caller made in the same run."""
    fs, p = _hadoop(spark, path)
    fs.delete(p, True)
