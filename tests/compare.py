"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "server_registry", "build_catalog", "log_ignore_patterns", "errorlog_lines", "backup_history", "job_catalog",
    "job_history", "database_catalog", "file_stats", "disk_volumes", "service_states", "role_memberships",
    "instance_properties", "database_details", "exported_lines", "restore_requests",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}") if v != v.to_integral_value() else int(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def within(a, b, seconds: float) -> bool:
    """Rows equal but for timestamps that differ by ``seconds`` at most."""
    return len(a) == len(b) and all(
        abs((x - y).total_seconds()) <= seconds if isinstance(x, dt.datetime) and isinstance(y, dt.datetime) else x == y
        for x, y in zip(a, b)
    )


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, seconds: float = 0):
    a = spark_rows if ordered else sorted(spark_rows, key=sort_key)
    b = duck_rows if ordered else sorted(duck_rows, key=sort_key)
    if len(a) != len(b) or not all(within(x, y, seconds) for x, y in zip(a, b)):
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; spark only {only_a}; sql only {only_b}")
