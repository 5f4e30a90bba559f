"""Helpers that compare a Spark result with the same query answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "pet_sales",
    "sale_files",
    "load_log",
    "published_categories",
    "published_pets",
    "published_customers",
    "published_products",
    "published_sellers",
    "published_stores",
    "published_suppliers",
    "published_sales",
    "erasure_requests",
)


def data_root() -> str:
    """Folder holding the scale folders; taken from TEST_DATA_DIR only."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (decimal.Decimal, float)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, 6) + 0.0
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    """Spark result ``df`` and DuckDB ``sql`` hold the same rows (order ignored)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    left = normalise([tuple(r[i] for i in keep) for r in s_rows])
    right = normalise([tuple(r[i] for i in keep) for r in d_rows])
    if left != right:
        only_spark = list((left - right).elements())[:5]
        only_duck = list((right - left).elements())[:5]
        raise AssertionError(
            f"{sum(left.values())} Spark rows vs {sum(right.values())} DuckDB rows; "
            f"only in Spark: {only_spark}; only in DuckDB: {only_duck}"
        )
