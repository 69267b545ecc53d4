"""Row-multiset comparison of Spark results with DuckDB reference statements."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

INPUT_TABLES = [
    "release_session_log",
    "release_session_late",
    "user_action_log",
    "action_log_lines",
    "release_stages",
    "age_ranges",
    "user_devices",
]


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) and v is not pd.NA else None for v in rec))
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    return sorted(out, key=key)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """The Spark result and the expected rows are the same multiset, column by column name."""
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    got = spark_df.toPandas()
    a, b = _rows(got, columns), _rows(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i}: {x} != {y}"
