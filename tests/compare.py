"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb

TABLES = ("run_log", "subscribers", "predictions", "search_space", "parameter_classes", "customer", "supplier")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except Exception:
            return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else f"{round(v, 6):.6f}" if isinstance(v, float) else f"{v:020d}") for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_df, con, sql: str, tol: float = 1e-9) -> str | None:
    """None when equal as multisets of rows (floats within ``tol``), else a message."""
    left = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    rel = con.sql(sql)
    right = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    if list(spark_df.columns) != list(rel.columns):
        return f"columns differ: {spark_df.columns} vs {rel.columns}"
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    left.sort(key=_key)
    right.sort(key=_key)
    for a, b in zip(left, right):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            return f"first difference: {a} vs {b}"
    return None
