"""Comparison of Spark results with DuckDB results of the same SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from shopledger.feeds import FEEDS


def duck(root: str, extra_tables: tuple[str, ...] = ()) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [f.raw_table for f in FEEDS.values()] + list(extra_tables):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, str(v)))
    return out


def same_value(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns=None, limit_report=5):
    s = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    d = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    assert len(s) == len(d), f"row count differs: spark {len(s)} vs duckdb {len(d)}"
    bad = []
    for a, b in zip(s, d):
        if len(a) != len(b) or not all(same_value(x, y) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit_report]} columns={columns}"


def compare(df, con, sql):
    spark_rows = [tuple(r) for r in df.collect()]
    rel = con.sql(sql)
    duck_cols = rel.columns
    assert list(df.columns) == list(duck_cols), f"columns differ: {df.columns} vs {duck_cols}"
    assert_same_rows(spark_rows, rel.fetchall(), df.columns)
