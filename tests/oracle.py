"""Run reference SQL in DuckDB over the Parquet tables and compare with a job's result."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    def one(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, "nan") if math.isnan(x) else (1, f"{x:.6g}")
        return (1, str(x))
    return tuple(one(x) for x in row)


def close(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def compare(spark_rows: list[tuple], duck_rows: list[tuple]) -> str | None:
    """None when both row multisets agree (floats within 1e-9 relative); else a short description."""
    if len(spark_rows) != len(duck_rows):
        return f"row count {len(spark_rows)} != {len(duck_rows)}"
    a = sorted([tuple(_norm(x) for x in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(x) for x in r) for r in duck_rows], key=_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close_any(x, y) for x, y in zip(ra, rb)):
            return f"first difference: {ra} vs {rb}"
    return None


def _close_any(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close_any(x, y) for x, y in zip(a, b))
    return close(a, b)
