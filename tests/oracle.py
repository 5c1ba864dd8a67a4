"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "brands",
    "shop_events",
    "ingest_requests",
    "session_state",
    "intent_scores",
    "discount_ledger",
    "session_history",
    "brand_survey",
    "page_signals",
    "cart_actions",
    "catalog",
]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist"):
        return [_norm_value(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm_value(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm_value(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _norm_value(x) for k, x in v.asDict().items()}
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[list]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append([_norm_value(v) for v in rec])
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    return a == b


def _sort_key(row):
    return [(x is None, str(x)) for x in row]


def assert_matches(spark_df, root: str, sql: str, tol: float = 1e-9, keys: list[str] | None = None) -> int:
    """Assert the Spark result equals the DuckDB result as a multiset of rows."""
    got = spark_df.toPandas()
    want = duck(root, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g = sorted(_rows(got, cols), key=_sort_key)
    w = sorted(_rows(want, cols), key=_sort_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs oracle {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b, tol) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} oracle={bad[0][1]}"
    return len(g)
