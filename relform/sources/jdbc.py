"""Delivering model tables into a relational database over JDBC.

Rows go to the database in parallel: every Spark task writes its partition into a
staging table with batched inserts (``df.write.jdbc``).  One set-based statement
then merges the staging table into the target, and the staging table is dropped.
Set-based statements (``MERGE``, or PostgreSQL's ``INSERT ... ON CONFLICT``) run
through ``execute``, a callable supplied by the caller that runs a list of SQL
statements in one transaction on its own connection; a failure rolls the whole list
back, so the target is either fully updated or unchanged.

Keys follow the database's rules: a row whose merge key has a NULL part never
matches (``nulls_distinct=True``) and is inserted, as a unique constraint with
NULLs does; ``nulls_distinct=False`` matches NULL parts with each other instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

Execute = Callable[[Sequence[str]], None]


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _match(keys: Sequence[str], nulls_distinct: bool, t: str = "t", s: str = "s") -> str:
    parts = []
    for k in keys:
        eq = f"{t}.{_q(k)} = {s}.{_q(k)}"
        parts.append(eq if nulls_distinct else f"({eq} OR ({t}.{_q(k)} IS NULL AND {s}.{_q(k)} IS NULL))")
    return " AND ".join(parts)


def merge_statement(
    target: str,
    source: str,
    keys: Sequence[str],
    columns: Sequence[str],
    update: Sequence[str] | None = None,
    nulls_distinct: bool = True,
) -> str:
    """A standard ``MERGE`` of ``source`` into ``target`` on ``keys``.

    Matched rows get the ``update`` columns (default: every non-key column);
    unmatched rows are inserted with all ``columns``.
    """
    update = [c for c in (update if update is not None else columns) if c not in keys]
    sets = ", ".join(f"{_q(c)} = s.{_q(c)}" for c in update)
    cols = ", ".join(_q(c) for c in columns)
    vals = ", ".join(f"s.{_q(c)}" for c in columns)
    matched = f"\nWHEN MATCHED THEN UPDATE SET {sets}" if sets else ""
    return (
        f"MERGE INTO {_q(target)} t USING {_q(source)} s ON {_match(keys, nulls_distinct)}"
        f"{matched}\nWHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def on_conflict_statement(
    target: str,
    source: str,
    keys: Sequence[str],
    columns: Sequence[str],
    update: Sequence[str] | None = None,
    select: str | None = None,
) -> str:
    """PostgreSQL's ``INSERT ... SELECT ... ON CONFLICT (keys) DO UPDATE``.

    ``select`` replaces the plain ``SELECT columns FROM source`` (for example to
    resolve ids with a join inside the database).  ``keys`` must carry a unique
    constraint in the target.
    """
    update = [c for c in (update if update is not None else columns) if c not in keys]
    cols = ", ".join(_q(c) for c in columns)
    body = select or f"SELECT {cols} FROM {_q(source)}"
    action = "DO UPDATE SET " + ", ".join(f"{_q(c)} = EXCLUDED.{_q(c)}" for c in update) if update else "DO NOTHING"
    return f"INSERT INTO {_q(target)} ({cols})\n{body}\nON CONFLICT ({', '.join(_q(k) for k in keys)}) {action}"


def stage(df: DataFrame, url: str, staging: str, properties: Mapping[str, str] | None = None, batch_size: int = 10_000):
    """Write ``df`` into a new staging table, every task inserting its own partition."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", staging)
        .option("batchsize", batch_size)
        .options(**dict(properties or {}))
        .mode("errorifexists")
        .save()
    )


def jdbc_upsert(
    df: DataFrame,
    url: str,
    target: str,
    keys: Sequence[str],
    execute: Execute,
    *,
    update: Sequence[str] | None = None,
    nulls_distinct: bool = True,
    properties: Mapping[str, str] | None = None,
    statement: Callable[[str], str] | None = None,
) -> str:
    """Upsert ``df`` into ``target``: parallel staging, then one set-based statement.

    ``df`` should hold one row per key (the loads in :mod:`relform.plans.tables`
    produce that).  ``statement`` builds the merge from the staging table's name
    (default: :func:`merge_statement`).  The merge and the staging table's removal
    run in one transaction through ``execute``.  Returns the staging table name.
    """
    staging = f"stage_{target}_{uuid.uuid4().hex[:10]}"
    stage(df, url, staging, properties)
    merge = (
        statement(staging)
        if statement is not None
        else merge_statement(target, staging, keys, df.columns, update, nulls_distinct)
    )
    try:
        execute([merge])
    finally:
        execute([f"DROP TABLE {_q(staging)}"])
    return staging


MODEL_KEYS = {
    "users": ("user_id",),
    "drivers": ("driver_id",),
    "addresses": ("address_id",),
    "categories": ("category_id",),
    "stores": ("store_id",),
    "items": ("item_id",),
    "orders": ("order_id",),
    "order_items": ("order_item_id",),
    "deliveries": ("delivery_id",),
}
"""Tables with generated ids are delivered on their id, which the jobs keep stable, so
rows with a NULL unique-key part are not appended again."""

DELIVERY_ORDER = (
    ("addresses", "categories", "users", "drivers"),
    ("stores", "items"),
    ("orders",),
    ("order_items", "deliveries"),
)
"""Parents before children, so every commit leaves the references satisfied."""


def deliver_model(
    tables: Mapping[str, DataFrame],
    url: str,
    execute: Execute,
    properties: Mapping[str, str] | None = None,
) -> list[str]:
    """Deliver a refreshed model, one transaction per table, parents first.

    Rows the model does not hold are left in the database (nothing is deleted).
    """
    done = []
    for layer in DELIVERY_ORDER:
        for name in layer:
            if name in tables:
                jdbc_upsert(tables[name], url, name, MODEL_KEYS[name], execute, properties=properties)
                done.append(name)
    return done


def orders_per_file_statements(staging: str, target: str = "orders", addresses: str = "addresses") -> str:
    """Upsert one file's staged order headers, resolving the address id inside the
    database by exact text; headers with a NULL or unknown text drop out."""
    columns = [
        "order_id",
        "user_id",
        "store_id",
        "address_id",
        "created_at",
        "paid_at",
        "payment_type",
        "order_discount",
        "order_cancellation_reason",
    ]
    select = (
        "SELECT s.order_id, s.user_id, s.store_id, a.address_id, s.created_at, s.paid_at, s.payment_type, "
        f"s.order_discount, s.order_cancellation_reason FROM {_q(staging)} s "
        f"JOIN {_q(addresses)} a ON a.address = s.address_text"
    )
    return on_conflict_statement(target, staging, ["order_id"], columns, select=select)
