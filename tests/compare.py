"""Row-set comparison of a Spark job with its DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "tree_entries", "sync_marks", "copy_requests", "transfer_log", "dataset_archives", "image_files",
    "image_features", "runs", "run_params", "run_metrics", "head_weights", "model_outputs", "documents",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, digits: int = 6):
    cols = df.columns
    got = rows_of_spark(df, digits)
    rel = con.execute(sql)
    exp_cols = [d[0] for d in rel.description]
    exp = sorted((tuple(_norm(v, digits) for v in r) for r in rel.fetchall()), key=_key)
    assert cols == exp_cols, f"columns differ: {cols} vs {exp_cols}"
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:5]
        extra = [r for r in got if r not in set(exp)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected\n missing: {missing}\n extra: {extra}"
        )
