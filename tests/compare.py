"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from galley.schemas import SOURCE_DDL


def normalize(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return ("num", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return ("num", str(decimal.Decimal(value).normalize()) if value != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("float", round(value, 9))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_DDL:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir: str, sql: str):
    con = duck_views(tables_dir)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def bag(rows):
    out = {}
    for r in rows:
        key = repr(normalize(r))
        out[key] = out.get(key, 0) + 1
    return out


def assert_same_rows(spark_df, tables_dir: str, sql: str):
    cols, expected = duck_rows(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = spark_df.collect()
    b_got, b_exp = bag(got), bag(expected)
    missing = {k: v for k, v in b_exp.items() if b_got.get(k) != v}
    extra = {k: v for k, v in b_got.items() if b_exp.get(k) != v}
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
