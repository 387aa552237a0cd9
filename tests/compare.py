"""Comparing a Spark result with a DuckDB statement of the same result, as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["stations", "geocode_responses", "elevation_responses", "payloads", "observation_topic", "lag_topic",
          "reanalysis_hourly", "grid_messages"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _flatten(pdf: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for c in pdf.columns:
        col = pdf[c]
        sample = next((v for v in col if v is not None and not (isinstance(v, float) and math.isnan(v))), None)
        if isinstance(sample, dict) or hasattr(sample, "asDict"):
            keys = list(sample.keys()) if isinstance(sample, dict) else list(sample.asDict().keys())
            for k in keys:
                out[f"{c}.{k}"] = [None if v is None else (v[k] if isinstance(v, dict) else v.asDict()[k]) for v in col]
        elif pd.api.types.is_datetime64_any_dtype(col):
            ts = col.dt.tz_localize(None) if getattr(col.dt, "tz", None) is not None else col
            out[c] = [None if pd.isna(v) else int(v.value // 1000) for v in ts]
        elif type(sample) is datetime.date:  # DuckDB gives dates as timestamps
            out[c] = [None if v is None else (v - datetime.date(1970, 1, 1)).days * 86_400_000_000 for v in col]
        else:
            out[c] = [None if (v is None or (not isinstance(v, (list, np.ndarray, str)) and pd.isna(v))) else
                      (list(v) if isinstance(v, np.ndarray) else v) for v in col]
    return pd.DataFrame(out)


def _key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, float) and math.isnan(v):
        return (1, 0)
    if isinstance(v, (int, float, np.integer, np.floating)):
        return (2, round(float(v), 6))
    if isinstance(v, list):
        return (3, str(v))
    return (4, str(v))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=rel)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> int:
    """The Spark rows equal the SQL rows as multisets (floats within ``rel``); returns the row count."""
    left = _flatten(spark_df.toPandas())
    right = _flatten(con.sql(sql).df())
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    lrows = sorted((tuple(r) for r in left.itertuples(index=False)), key=lambda r: tuple(_key(v) for v in r))
    rrows = sorted((tuple(r) for r in right.itertuples(index=False)), key=lambda r: tuple(_key(v) for v in r))
    for i, (a, b) in enumerate(zip(lrows, rrows)):
        for c, x, y in zip(left.columns, a, b):
            assert _same(x, y, rel), f"row {i} column {c}: spark={x!r} sql={y!r}\n{a}\n{b}"
    return len(left)
