"""Comparison helpers for tests: multiset equality of rows, with float tolerance."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["washes_left", "washes_right", "engine_stats_left", "engine_stats_right", "recon_specs"]


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    return v


def canon(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return canon(tuple(r) for r in df.collect())


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    res = con.execute(sql).df()
    return list(res.columns), canon(res.itertuples(index=False, name=None))


def assert_same_rows(df, sql: str, data_dir: str):
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    assert got == expected
