"""Shaping scored rows: the prediction projection, the run stamp and a repeatable preview."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.schemas import ID, PREDICTION, RUN_ID, RUN_TEXT_MAX, RUN_TS, RUN_TS_FORMAT


def select_predictions(df: DataFrame, id_col: str = ID) -> DataFrame:
    """Keeps the id when there is one (as BIGINT) and the prediction as INT."""
    cols = [F.col(id_col).cast("bigint").alias(id_col)] if id_col in df.columns else []
    return df.select(*cols, F.col(PREDICTION).cast("int").alias(PREDICTION))


def run_timestamp(now: dt.datetime | None = None) -> str:
    """The run time as text, read once on the driver so that every row gets the same value."""
    return (now or dt.datetime.now()).strftime(RUN_TS_FORMAT)


def check_run_text(value: str, name: str) -> str:
    if value is None or len(value) > RUN_TEXT_MAX:
        raise ValueError(f"{name} must be text of at most {RUN_TEXT_MAX} characters")
    return value


def stamp_run(df: DataFrame, run_ts: str | None = None, run_id: str | None = None) -> DataFrame:
    """Adds the run time (and the run id when given) as literals, the same on all rows."""
    stamps = {RUN_TS: F.lit(check_run_text(run_ts or run_timestamp(), RUN_TS))}
    if run_id is not None:
        stamps = {RUN_ID: F.lit(check_run_text(run_id, RUN_ID)), **stamps}
    return df.withColumns(stamps)


def preview(df: DataFrame, order_by: Sequence[Column], n: int = 4) -> DataFrame:
    """The first ``n`` rows in a repeatable order; planned as a per-partition top-n and a final merge."""
    return df.orderBy(*order_by).limit(n)
