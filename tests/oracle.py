"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return ("n", "nan")
        return ("n", round(f, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0", None)
    return ("s", str(v))


def _key(row):
    return tuple((x[0], str(x[1])) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, root: str, sql: str, ordered: bool = False):
    cols, expected = duck(root, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got]
        b = [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, b = normalise(got), normalise(expected)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
