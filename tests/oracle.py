"""Comparing a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "delivery_feed",
    "known_users",
    "known_drivers",
    "known_addresses",
    "known_categories",
    "known_stores",
    "known_products",
    "known_orders",
    "known_order_lines",
    "known_deliveries",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return repr(round(v, 9))
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (int, bool, str)):
        return str(v) if not isinstance(v, bool) else str(int(v))
    return str(v)


def rows_of_spark(df) -> Counter:
    return Counter(tuple(canonical(v) for v in r) for r in df.collect())


def rows_of_duckdb(con, sql: str) -> Counter:
    return Counter(tuple(canonical(v) for v in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - duck_rows).elements())[:limit]
    missing = list((duck_rows - spark_rows).elements())[:limit]
    return f"only in Spark: {extra}\nonly in DuckDB: {missing}"


def assert_same(df, con, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_duckdb(con, sql)
    assert sum(got.values()) == sum(want.values()) and got == want, (
        f"{sum(got.values())} Spark rows vs {sum(want.values())} DuckDB rows\n" + diff(got, want)
    )
