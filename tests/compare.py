"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd

IGNORED = {"created_at"}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(columns, rows):
    keep = [i for i, c in enumerate(columns) if c not in IGNORED]
    return [c for i, c in enumerate(columns) if i in keep], [[_norm(r[i]) for i in keep] for r in rows]


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False):
    s_cols, s_rows = rows_of(spark_df.columns, spark_df.collect())
    res = con.execute(sql)
    d_cols, d_rows = rows_of([d[0] for d in res.description], res.fetchall())
    assert s_cols == d_cols, f"columns differ:\nspark  {s_cols}\nduckdb {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}"
    if not ordered:
        s_rows = sorted(s_rows, key=_sort_key)
        d_rows = sorted(d_rows, key=_sort_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        for c, x, y in zip(s_cols, a, b):
            assert _close(x, y), f"row {i} column {c}: spark {x!r} duckdb {y!r}\nspark {a}\nduckdb {b}"
