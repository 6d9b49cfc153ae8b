"""Comparison helpers: Spark results against SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "specimens", "ch_calls", "id_crosswalk", "category_map", "smoking_registry",
    "smoking_reports", "treatment_timing", "id_lists",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def canon(rows, columns, digits: int = 6):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, con, sql: str, digits: int = 6):
    got = [r.asDict() for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [dict(zip(names, r)) for r in res.fetchall()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    a, b = canon(got, names, digits), canon(want, names, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
