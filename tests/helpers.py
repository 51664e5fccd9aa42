"""Comparison helpers: run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("bids", "bidders", "candidates", "bot_scores", "bid_uploads")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duck(folder)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)) or hasattr(a, "tolist") or hasattr(b, "tolist"):
        a = list(a.tolist() if hasattr(a, "tolist") else a)
        b = list(b.tolist() if hasattr(b, "tolist") else b)
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") or hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return out


def assert_same(spark_df, expected: pd.DataFrame, key, rel=1e-9, abs_tol=1e-9):
    """Same columns, same rows (matched on ``key``) and values equal within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(spark_df.columns)
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    key = list(key)

    def keyed(pdf):
        d = {}
        for r in rows_of(pdf, cols):
            k = tuple(r[cols.index(c)] for c in key)
            assert k not in d, f"duplicate key {k}"
            d[k] = r
        return d

    g, e = keyed(got), keyed(expected)
    assert set(g) == set(e), f"keys differ: {list(set(g) ^ set(e))[:5]}"
    bad = []
    for k, row in g.items():
        for c, a, b in zip(cols, row, e[k]):
            if not _close(a, b, rel, abs_tol):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} cells differ, e.g. {bad[:5]}"
