"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "commits", "commit_geo", "patrons", "badges", "catalogue_lines", "book_texts", "exam_results",
    "course_members", "players", "number_lists", "int_ranges", "file_renames",
    "documents", "embeddings",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def rows_of_spark(df, digits: int = 9):
    return [tuple(norm(v, digits) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 9):
    return [tuple(norm(v, digits) for v in row) for row in con.execute(sql).fetchall()]


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    if not ordered:
        spark_rows = sorted(spark_rows, key=sort_key)
        duck_rows = sorted(duck_rows, key=sort_key)
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} rows vs {len(duck_rows)}"
    for a, b in zip(spark_rows, duck_rows):
        assert a == b, f"{a} != {b}"
