"""Comparing a Spark result with DuckDB reference SQL as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("web_events", "event_batches", "qa_results")
JSON_COLUMNS = {"sample_json"}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _json_norm(x):
    if isinstance(x, dict):
        return {k: _json_norm(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_json_norm(v) for v in x]
    if isinstance(x, (int, Decimal)) and not isinstance(x, bool):
        return str(Decimal(x).normalize())
    return x


def _norm(v, name: str):
    if v is None:
        return None
    if name in JSON_COLUMNS and isinstance(v, str):
        return json.dumps(_json_norm(json.loads(v, parse_float=Decimal)), sort_keys=True)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, name) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(columns, rows) -> Counter:
    return Counter(tuple(_norm(v, c) for c, v in zip(columns, r)) for r in rows)


def assert_same(spark_df, con, sql: str, columns=None):
    cur = con.execute(sql)
    duck_cols = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    cols = columns or spark_df.columns
    assert duck_cols == list(cols), (duck_cols, cols)
    got = rows_of(cols, [tuple(r) for r in spark_df.select(*cols).collect()])
    want = rows_of(cols, duck_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
