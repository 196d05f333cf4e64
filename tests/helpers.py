"""Comparison helpers: run reference SQL in DuckDB and compare results order-insensitively."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import pandas as pd

SOURCE_TABLES = ("schools", "users", "logins", "study_sessions")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _num(v: float):
    if math.isnan(v):
        return None
    return str(int(v)) if v.is_integer() else repr(round(v, 9))


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return _num(v)
    if isinstance(v, (pd.Timestamp, datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return _num(v)
    if isinstance(v, bool):
        return str(v)
    return str(v)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple("" if x is None else x for x in r))


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"\n got: {x}\n exp: {y}"
