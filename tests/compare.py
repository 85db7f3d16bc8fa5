"""Comparing a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("comment_archive", "comment_feed", "metric_lines", "probe_records",
              "metric_specs")


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _rows(frame: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in frame[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(pd.Timestamp(v)) if isinstance(v, (pd.Timestamp,)) or
                         type(v).__name__ == "datetime" else _norm(v) for v in rec))
    return out


def _key(row):
    def part(x):
        if isinstance(x, float):
            x = float(f"{x:.9g}")
        return (x is None, type(x).__name__, x if x is not None else 0)
    return tuple(part(x) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """Equal as multisets of rows, doubles within 1e-9."""
    cols = spark_df.columns
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    got = sorted(_rows(spark_df.toPandas(), cols), key=_key)
    want = sorted(_rows(expected, cols), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
