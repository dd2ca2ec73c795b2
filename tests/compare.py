"""Compares a Spark result with a DuckDB statement over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "nutrient_rows",
    "raw_nutrient_cells",
    "cluster_models",
    "model_centers",
    "prediction_log",
    "load_manifest",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm(v, digits: int):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=repr)


def spark_rows(sdf) -> pd.DataFrame:
    rows = sdf.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=sdf.columns, dtype=object)


def assert_same(sdf, sql: str, data_dir: str, digits: int = 9) -> None:
    got = spark_rows(sdf)
    want = duckdb_frame(sql, data_dir).astype(object)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows_of(got, digits), rows_of(want, digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:5]
        raise AssertionError(f"{sum(x != y for x, y in zip(a, b))} rows differ, e.g. {diff}")
