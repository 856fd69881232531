"""Compare a Spark result with reference SQL run by DuckDB over the same
parquet tables (each registered as a view under its table name)."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, root: str, places: int = 6, ordered: bool = False, rel: float = 1e-9):
    cols, expected = duck(sql, root)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    got = rows_of(df)
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)}"
    g = [tuple(_norm(v, places) for v in r) for r in got]
    e = [tuple(_norm(v, places) for v in r) for r in expected]
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
        g, e = sorted(g, key=key), sorted(e, key=key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -places), (a, b)
            else:
                assert x == y, (a, b)
