"""Comparing Spark results with DuckDB results, order-insensitively."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ("listings", "csv_drops", "neighbourhoods", "stop_words", "what_if")


def duck_run(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _sort_key(row: tuple):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 6):+.6e}"))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-6, ordered=False):
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (
        list(spark_pdf.columns),
        list(duck_pdf.columns),
    )
    a, b = _rows(spark_pdf), _rows(duck_pdf)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a.sort(key=_sort_key)
        b.sort(key=_sort_key)
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel) for x, y in zip(ra, rb)), f"{ra} != {rb}"
