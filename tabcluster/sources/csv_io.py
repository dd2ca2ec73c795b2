"""CSV landing files: untyped and typed reads, header and headerless writes, and prediction export.

Writes always replace a destination folder with distributed part files (never one file through the
driver), and refuse a destination that overlaps an input before anything is deleted: Spark deletes the
old files first, so overwriting a path that is being read destroys it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabcluster.sources.storage import refuse_overlap

# Cell padding is handled by the caller's trimming rules, never silently by the CSV writer or reader.
_NO_TRIM = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_raw(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Reads CSV with a header, every column as text. ``schema`` (all strings) skips the header pass.

    ``multi_line`` accepts line breaks inside quoted cells; each file is then read by one task, else by several.
    """
    reader = spark.read.option("header", "true").option("multiLine", multi_line).options(**_NO_TRIM)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | None = None, check_header: bool = False) -> DataFrame:
    """Reads CSV with a header; with ``schema`` the types are declared, otherwise inferred by a full pass.

    Columns are matched to files by position. With ``check_header`` every file's header must name the
    declared columns in order, so files whose columns were swapped fail instead of being read crosswise.
    """
    reader = spark.read.option("header", "true")
    if check_header:
        reader = reader.option("enforceSchema", "false")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True, inputs: Sequence[str] = ()) -> None:
    """Replaces ``path`` with CSV part files, with or without a header line, cells written as they are."""
    refuse_overlap(df.sparkSession, path, list(inputs))
    df.write.mode("overwrite").option("header", "true" if header else "false").options(**_NO_TRIM).csv(path)


def wants_header(destination: str, header: bool | None = None) -> bool:
    """Header unless the destination is on HDFS; an explicit ``header`` flag overrides the choice."""
    if header is not None:
        return header
    return not destination.startswith("hdfs://")


def export_predictions(df: DataFrame, destination: str, inputs: Sequence[str], header: bool | None = None) -> None:
    """Writes stamped predictions, choosing the header from the destination's scheme."""
    write_csv(df, destination, header=wants_header(destination, header), inputs=inputs)
