"""Helpers shared by the tests: data folders, DuckDB references, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("ticks", "ticker_responses", "coins", "markets")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", decimal.Decimal(v))
    if isinstance(v, float):
        return ("float", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("val", v)


def _sort_key(row, float_cols):
    out = []
    for i, v in enumerate(row):
        if i in float_cols:
            continue
        out.append((v is None, str(v)))
    return out


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collect with timestamps as UTC epoch microseconds, independent of the session zone."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        cols.append(c.alias(f.name))
    rows = df.select(*cols).collect()
    out = []
    for r in rows:
        vals = []
        for f, v in zip(df.schema.fields, r):
            if isinstance(f.dataType, T.TimestampType) and v is not None:
                vals.append(("ts", v))
            else:
                vals.append(None if v is None else _norm(v))
        out.append(tuple(vals))
    return out


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(None if v is None else _norm(v) for v in r) for r in cur.fetchall()]
    return names, rows


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "float" or b[0] == "float":
        x = float(a[1]) if a[0] != "list" else None
        y = float(b[1]) if b[0] != "list" else None
        if x is None or y is None:
            return False
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-30)
    return a == b


def assert_same_rows(df: DataFrame, con, sql: str, rel: float = 1e-9) -> int:
    """Spark result equals the DuckDB result as a multiset, doubles to ``rel``."""
    names, expected = duck_rows(con, sql)
    got = spark_rows(df)
    assert list(df.columns) == names, (df.columns, names)
    float_cols = {i for i, f in enumerate(df.schema.fields)
                  if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=lambda r: _sort_key(r, float_cols))
    expected.sort(key=lambda r: _sort_key(r, float_cols))
    for g, e in zip(got, expected):
        for i, (a, b) in enumerate(zip(g, e)):
            assert _close(a, b, rel), (names[i], g, e)
    return len(got)


def with_large_ids(sf: str, folder: str) -> str:
    """A copy of the tables in which responses and polls but the first have ids far apart."""
    con = duck(sf_dir(sf))
    for t in TABLES:
        rows = f"SELECT * FROM {t}"
        if t == "ticker_responses":
            far = f"CASE WHEN poll_id > 1 THEN poll_id * {10 ** 16} ELSE 0 END"
            rows = f"SELECT * REPLACE (response_id + {far} AS response_id, poll_id + {far} AS poll_id) FROM {t}"
        con.execute(f"COPY ({rows}) TO '{folder}/{t}.parquet' (FORMAT parquet)")
    return folder
