"""Comparing a Spark result with DuckDB reference SQL over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

COLLECTIONS = ["order_docs", "customer_docs", "order_changes", "order_export_lines",
               "state_regions"]


def duckdb_result(folder: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in COLLECTIONS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


def spark_result(df) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[dict], expected: list[dict], columns: list[str] | None = None,
                     rel: float = 1e-9) -> None:
    """Unordered comparison with a relative tolerance for floating point."""
    columns = columns or (list(expected[0].keys()) if expected else
                          (list(actual[0].keys()) if actual else []))
    a = sorted((tuple(_norm(r[c]) for c in columns) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(r[c]) for c in columns) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert all(_close(p, q, rel) for p, q in zip(x, y)), \
            f"row {i} differs:\n  spark  {x}\n  duckdb {y}\n  columns {columns}"
