"""Compare a Spark result with a SQL statement run by DuckDB over the same files."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["cust_profile", "recent_dates", "wm_txn", "cc_apply", "fx_txn", "ln_apply",
          "web_visits", "target_cust"]


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    """Numbers compare as floats to 6 places; every kind of missing value is None."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return round(float(v), 6) + 0.0
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_same(spark_df, base_dir: str, sql: str) -> int:
    """Assert equal multisets of rows; returns the row count."""
    got = spark_df.toPandas()
    want = duckdb_frame(base_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows_of(got, list(got.columns)), rows_of(want, list(got.columns))
    assert len(a) == len(b), f"row counts differ: spark {len(a)}, sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: spark {x} vs sql {y}"
    return len(a)
