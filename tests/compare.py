"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = ["dongs", "admin_map", "dong_stats", "district_stats", "gazetteer", "facilities", "api_pages",
          "preferences", "request_log", "served_recommendations", "posts", "weights", "cluster_labels"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return json.dumps({str(k): _norm(x, digits) for k, x in sorted(v.items())}, ensure_ascii=False)
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x, digits) for x in v], ensure_ascii=False, default=str)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c], 9) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c], 9) for c in columns))
    return out


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), x if x is not None else 0) for x in row)


def assert_same_rows(actual, expected, rel_tol=1e-7):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=lambda r: json.dumps(r, default=str, ensure_ascii=False))
    e = sorted(expected, key=lambda r: json.dumps(r, default=str, ensure_ascii=False))
    for x, y in zip(a, e):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
