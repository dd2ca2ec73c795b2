"""Catalog tables whose partitions are replaced by pointing them to finished folders.

New content is written to a fresh folder of the shared storage first; then the catalog switches the partition to it.
Readers see the old content or the new, and a job that stops before the switch changes nothing. Folders that a table no
longer uses stay until they are removed by hand. For tables that outlive a session, the session needs a persistent
catalog, such as a Hive metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcluster.sources.storage import list_dirs, make_dirs, new_work_dir

BUCKET = "bucket"
BUCKETS = 32


def bucket_of(key: str) -> Column:
    """The partition of a row in tables that are split by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def new_name(prefix: str) -> str:
    """A table name that no other table has."""
    return f"{prefix}_{uuid.uuid4().hex}"


def create_table(spark: SparkSession, table: str, schema: T.StructType, partition_by: str | None = None) -> str:
    """Creates a Parquet table on shared storage unless it exists; returns its name.

    A ``partition_by`` outside the schema is added to it as an integer.
    """
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema]
    if partition_by and partition_by not in schema.names:
        columns.append(f"`{partition_by}` int")
    split = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(columns)}) USING parquet {split} LOCATION '{new_work_dir(spark, table)}'")
    return table


def append(df: DataFrame, table: str) -> None:
    """Adds rows to a table, each to its partition."""
    df.select(*df.sparkSession.table(table).columns).write.insertInto(table)


def _switch(spark: SparkSession, table: str, column: str, folders: dict[object, str]) -> None:
    def partition(value: object) -> str:
        text = str(value).replace("\\", "\\\\").replace("'", "\\'")
        return f"PARTITION (`{column}` = {value if isinstance(value, int) else f"'{text}'"})"

    if not folders:
        return
    known = spark.sql(f"SHOW PARTITIONS {table}").count() > 0
    added = " ".join(f"{partition(v)} LOCATION '{folder}'" for v, folder in folders.items())
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")
    if known:
        for value, folder in folders.items():
            spark.sql(f"ALTER TABLE {table} {partition(value)} SET LOCATION '{folder}'")


def replace_partition(df: DataFrame, table: str, column: str, value: str) -> None:
    """Makes ``df`` the whole content of one partition, in one step."""
    spark = df.sparkSession
    folder = new_work_dir(spark, table)
    df.select(*[c for c in spark.table(table).columns if c != column]).write.parquet(folder)
    _switch(spark, table, column, {value: folder})


def write_buckets(df: DataFrame, name: str) -> tuple[str, list[int]]:
    """Writes ``df`` to a fresh folder, split by its bucket; returns the folder and the buckets that have rows."""
    folder = new_work_dir(df.sparkSession, name)
    df.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
    return folder, [int(d.split("=")[1]) for d in list_dirs(df.sparkSession, folder) if d.startswith(f"{BUCKET}=")]


def adopt_buckets(spark: SparkSession, table: str, folder: str, buckets: Iterable[int]) -> None:
    """Makes what :func:`write_buckets` wrote to ``folder`` the whole content of some buckets of a table."""
    _switch(spark, table, BUCKET, {b: f"{folder}/{BUCKET}={b}" for b in buckets})


def replace_buckets(df: DataFrame, table: str, buckets: Iterable[int]) -> None:
    """Makes ``df`` the whole content of some buckets of a table; those without rows become empty."""
    folder, written = write_buckets(df.select(*df.sparkSession.table(table).columns), table)
    for b in set(buckets) - set(written):
        make_dirs(df.sparkSession, f"{folder}/{BUCKET}={b}")
    adopt_buckets(df.sparkSession, table, folder, buckets)
