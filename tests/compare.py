"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import Row

TABLES = ["census_lines", "locality_records", "jurisdictions", "expected_files"]


def canonical(value):
    """A comparable, hashable form of a cell: timestamps as UTC, nested rows
    and structs as tuples, lists as tuples, decimals as ints."""
    if isinstance(value, Row):
        return tuple(canonical(v) for v in value)
    if isinstance(value, dict):
        return tuple(canonical(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        return round(value, 6)
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(canonical(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = sorted((tuple(canonical(v) for v in r) for r in rel.fetchall()), key=repr)
    return cols, rows


def assert_same(df, sql: str, tables_dir: str) -> None:
    cols, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    for a, b in zip(got, expected):
        assert a == b, f"first difference: {a!r} vs {b!r}"
