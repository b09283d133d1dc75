"""Compare a job's rows with its equivalent SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("watchlist", "raw_messages", "completed_messages", "service_replies", "status_lines", "index_docs",
          "saved_state")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """A comparable form: instants as UTC microseconds, floats to 9 significant digits, lists as tuples."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def rows_of_sql(con, query: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.sql(query).fetchall())


def _split(row):
    """Row without its floats (compared exactly) and its floats (compared with a tolerance)."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, tuple) and len(v) == 2 and v[0] == "f":
            exact.append("f")
            floats.append(v[1])
        else:
            exact.append(v)
    return repr(tuple(exact)), floats


def _close(a: list, b: list, rel: float = 1e-9) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) for x, y in zip(a, b))


def same_rows(got: Counter, want: Counter) -> bool:
    if sum(got.values()) != sum(want.values()):
        return False
    left = sorted(_split(r) for r in got.elements())
    right = sorted(_split(r) for r in want.elements())
    return all(lk == rk and _close(lf, rf) for (lk, lf), (rk, rf) in zip(left, right))


def compare(spark_df, con, query: str) -> tuple[bool, str]:
    got, want = rows_of_spark(spark_df), rows_of_sql(con, query)
    if got == want or same_rows(got, want):
        return True, f"{sum(got.values())} rows equal"
    extra, missing = got - want, want - got
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())}; "
                   f"only spark: {list(extra)[:3]}; only sql: {list(missing)[:3]}")
