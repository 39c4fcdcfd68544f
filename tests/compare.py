"""Order-free comparison of query results with reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if isinstance(v, dict):
        return tuple(sorted((str(k), _canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def canon_rows(rows, columns):
    out = [tuple(_canon(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duckdb_rows(folder: str, sql: str, tables=("endpoints", "poll_state", "responses", "endpoint_changes",
                                              "app_runs")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols


def assert_same(spark_df, folder: str, sql: str):
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    cols = spark_df.columns
    want, wcols = duckdb_rows(folder, sql)
    assert set(wcols) == set(cols), (wcols, cols)
    g, w = canon_rows(got, cols), canon_rows(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
