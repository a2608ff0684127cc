"""Comparison helpers for tests: Spark rows against DuckDB rows."""

from __future__ import annotations

import math
import os

import duckdb


def duck(tables_dir: str, sql: str, tables=("block_values", "xwalk_rows", "survey_responses", "place_shapes", "metro_shapes", "water_areas")):
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def as_multiset(rows, cols, digits=9):
    out = {}
    for r in rows:
        key = tuple(_norm(r[c], digits) for c in cols)
        out[key] = out.get(key, 0) + 1
    return out


def assert_same_rows(spark_df, duck_rows, cols=None, digits=9):
    cols = cols or spark_df.columns
    got = as_multiset([r.asDict() for r in spark_df.collect()], cols, digits)
    want = as_multiset(duck_rows, cols, digits)
    missing = {k: v for k, v in want.items() if got.get(k) != v}
    extra = {k: v for k, v in got.items() if want.get(k) != v}
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
