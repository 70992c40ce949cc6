"""Small feeds built by the tests: rows with valid constants where a case does not
care, written as a combined feed table or as separate drop files."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2026, 1, 1, 10, 0, 0)

RAW_TYPES = {
    "order_id": pa.int64(),
    "user_id": pa.int64(),
    "user_phone": pa.string(),
    "address_text": pa.string(),
    "created_at": pa.timestamp("us"),
    "paid_at": pa.timestamp("us"),
    "payment_type": pa.string(),
    "order_discount": pa.float64(),
    "order_cancellation_reason": pa.string(),
    "store_id": pa.int64(),
    "store_address": pa.string(),
    "item_id": pa.int64(),
    "item_title": pa.string(),
    "item_category": pa.string(),
    "item_quantity": pa.int64(),
    "item_price": pa.float64(),
    "item_canceled_quantity": pa.int64(),
    "item_replaced_id": pa.float64(),
    "item_discount": pa.float64(),
    "driver_id": pa.int64(),
    "driver_phone": pa.string(),
    "delivery_started_at": pa.timestamp("us"),
    "delivered_at": pa.timestamp("us"),
    "canceled_at": pa.timestamp("us"),
}

DEFAULTS = {
    "order_id": 1,
    "user_id": 1,
    "user_phone": "+70000000001",
    "address_text": "Home 1",
    "created_at": T0,
    "paid_at": T0 + dt.timedelta(minutes=1),
    "payment_type": "card",
    "order_discount": 0.0,
    "order_cancellation_reason": None,
    "store_id": 1,
    "store_address": "Store 1",
    "item_id": 1,
    "item_title": "Milk",
    "item_category": "Dairy",
    "item_quantity": 1,
    "item_price": 10.0,
    "item_canceled_quantity": 0,
    "item_replaced_id": None,
    "item_discount": 0.0,
    "driver_id": 1,
    "driver_phone": "+70000000009",
    "delivery_started_at": T0 + dt.timedelta(minutes=20),
    "delivered_at": T0 + dt.timedelta(minutes=50),
    "canceled_at": None,
}


def table(rows: list[dict], types: dict | None = None) -> pa.Table:
    types = {**RAW_TYPES, **(types or {})}
    full = [{**DEFAULTS, **r} for r in rows]
    cols = {name: pa.array([r[name] for r in full], type=t) for name, t in types.items()}
    return pa.table(cols)


def combined(folder: str, files: dict[str, list[dict]]) -> str:
    """Write one combined feed table with source_file and file_row; return its folder."""
    parts = []
    for name, rows in files.items():
        t = table(rows)
        t = t.add_column(0, "file_row", pa.array(range(len(rows)), pa.int64()))
        t = t.add_column(0, "source_file", pa.array([name] * len(rows), pa.string()))
        parts.append(t)
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.concat_tables(parts), os.path.join(folder, "delivery_feed.parquet"))
    return folder


def drop_files(folder: str, files: dict[str, list[dict]], types: dict[str, dict] | None = None) -> str:
    """Write each file's rows as its own Parquet drop file."""
    os.makedirs(folder, exist_ok=True)
    for i, (name, rows) in enumerate(files.items()):
        path = os.path.join(folder, name)
        pq.write_table(table(rows, (types or {}).get(name)), path)
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    return folder
