"""Compare a Spark result with an SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["sales_uploads", "invoice_lines", "store_weekly", "store_features",
          "market_orders", "market_items", "market_payments", "cities",
          "weather_requests", "weather_payloads", "epoch_logs", "orders", "customer",
          "lineitem", "part", "nation", "weather_history", "country_cities", "store_cities"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x))
                 for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in data]


def assert_matches(df, con, sql, key=None, rel=1e-6):
    """The Spark DataFrame and the SQL result hold the same rows (as multisets),
    numbers equal within ``rel``."""
    cols, s_rows = rows_of_spark(df)
    d_rows = rows_of_duck(con, sql, cols)
    assert len(s_rows) == len(d_rows), f"row count {len(s_rows)} != {len(d_rows)}"
    if key:
        ki = [cols.index(k) for k in key]

        def sk(r):
            return tuple(str(r[i]) for i in ki)
    else:
        sk = _key
    s_sorted, d_sorted = sorted(s_rows, key=sk), sorted(d_rows, key=sk)
    for a, b in zip(s_sorted, d_sorted):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel), f"column {c}: spark {x!r} != sql {y!r}\n{a}\n{b}"
