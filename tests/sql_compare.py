"""Comparing a query's rows with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime
import glob
import math
import os

import duckdb


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every ``<name>.parquet`` of ``base_dir`` registered as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows, columns=None, order=None):
    if order is not None:
        index = [columns.index(c) for c in order]
        rows = [tuple(r[i] for i in index) for r in rows]
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, base_dir: str, sql: str) -> tuple[collections.Counter, collections.Counter]:
    """Rows only in the query's result, and rows only in the statement's (empty when equal)."""
    got_cols = df.columns
    got = multiset([tuple(r) for r in df.collect()])
    cols, rows = duck_rows(base_dir, sql)
    assert sorted(cols) == sorted(got_cols), (cols, got_cols)
    want = multiset(rows, cols, got_cols)
    return got - want, want - got
