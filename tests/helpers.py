"""Comparison helpers: run reference SQL in DuckDB over the same Parquet
tables and compare with a Spark result, ignoring row order."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["order_lines", "products", "categories", "mart_orders", "state_points"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else v)
                 for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6):
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=lambda r: repr(_key(r)))
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=lambda r: repr(_key(r)))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (ra, re_)
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def compare_with_sql(df, folder: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-6):
    cols, expected = sql_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, rel, abs_tol)
