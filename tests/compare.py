"""Compare a Spark DataFrame with the rows of a DuckDB query as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb

TABLES = [
    "raw_posts",
    "raw_comments",
    "post_responses",
    "comment_pages",
    "fetch_status",
    "id_lines",
]


def duck(store_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{store_dir}/{t}.parquet'")
    return con


def _norm(v, float_digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v.is_integer():
            return int(v)
        return round(v, float_digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return json.dumps(row, default=str, sort_keys=True)


def spark_rows(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append([_norm(json.loads(r[c]) if c in json_cols and r[c] is not None else r[c]) for c in cols])
    return cols, out


def duck_rows(con, sql, cols, json_cols=()):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in cols]
    out = []
    for r in rows:
        out.append([_norm(json.loads(r[i]) if cols[k] in json_cols and r[i] is not None else r[i]) for k, i in enumerate(idx)])
    return out


def assert_same_rows(df, con, sql, json_cols=()):
    cols, got = spark_rows(df, json_cols)
    want = duck_rows(con, sql, cols, json_cols)
    g = sorted(map(_key, got))
    w = sorted(map(_key, want))
    if g != w:
        gs, ws = set(g), set(w)
        raise AssertionError(
            f"rows differ: spark {len(g)} duckdb {len(w)}\n only spark: {sorted(gs - ws)[:3]}\n only duckdb: {sorted(ws - gs)[:3]}"
        )
