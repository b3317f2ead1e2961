"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "quotes", "station_lines", "observations", "event_feed",
    "reservation_rows", "schedule_rows", "posts", "lexicon",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def spark_rows(df, digits=6):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[i].asDict(recursive=True) if hasattr(r[i], "asDict") else
                               [x.asDict(recursive=True) if hasattr(x, "asDict") else x for x in r[i]]
                               if isinstance(r[i], list) else r[i], digits) for i in range(len(r))))
    return out


def duck_rows(con, sql, digits=6):
    return [tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df, con, sql, ordered=False, digits=6):
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
