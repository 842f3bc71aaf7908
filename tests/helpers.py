"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
from pyspark.sql import Row

SOURCE_TABLES = ["order_feed", "order_history", "draft_headers", "draft_lines", "menu_history"]


def normalize(value):
    """Spark and DuckDB values in one comparable shape."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows(df) -> list[tuple]:
    return [normalize(r) for r in df.collect()]


def multiset(values: list[tuple]) -> list[tuple]:
    return sorted(values, key=repr)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    return [normalize(r) for r in duck(tables_dir).execute(sql).fetchall()]
