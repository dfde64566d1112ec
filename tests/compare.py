"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

# The delivered tables that reference SQL may read, registered as views.
TABLES = (
    "feed_files",
    "prescribing_rows",
    "dispensing_rows",
    "hospital_rows",
    "code_releases",
    "trust_codes",
    "bnf_details",
    "code_successors",
    "price_concessions",
    "pack_sizes",
)


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        # A date read through pandas arrives as a timestamp at midnight.
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def diff(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when both frames hold the same rows (any order); otherwise a short description."""
    if list(spark_df.columns) != list(duck_df.columns):
        return f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}"
    cols = list(spark_df.columns)
    a = sorted(rows_of(spark_df, cols), key=_key)
    b = sorted(rows_of(duck_df, cols), key=_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)):
            return f"first differing row:\n spark {x}\n duck  {y}"
    return None
