"""Constraint audits over a stored model and the wide view rebuilt from it.

The audits read the nine tables under their state names and return the rows that
break a primary, unique or foreign key; a publishing job stops when any is found.
:func:`audit_first_load` runs all 23 constraints over the tables a first load would
build, before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.constraints import foreign_key_violations, primary_key_violations, unique_violations
from relform.operators.joins import join_dimension
from relform.plans import loads
from relform.plans.model import DEPENDS, check_all, model_plan
from relform.schema import MODEL, STATE_NAMES, TABLES
from relform.sources.catalog import read_feed, read_state
from relform.sources.snapshot import SnapshotStore
from relform.sources.work import new_location


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated primary keys of the nine stored tables."""
    state = read_state(spark, root)
    return _union(
        [primary_key_violations(state[t.name], t.primary_key, STATE_NAMES[t.name]) for t in MODEL]
    )


def audit_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of the four unique keys; rows with a NULL key part are exempt."""
    state = read_state(spark, root, ["addresses", "categories", "order_items", "deliveries"])
    return _union(
        [
            unique_violations(state[name], TABLES[name].unique, STATE_NAMES[name])
            for name in ("addresses", "categories", "order_items", "deliveries")
        ]
    )


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, for all ten references."""
    state = read_state(spark, root)
    parts = []
    for t in MODEL:
        for fk in t.references:
            parts.append(
                foreign_key_violations(
                    state[t.name],
                    fk.column,
                    t.primary_key,
                    state[fk.parent],
                    fk.parent_key,
                    f"{STATE_NAMES[t.name]}.{fk.column}",
                )
            )
    return _union(parts)


def audit_first_load(spark: SparkSession, root: str) -> DataFrame:
    """Violated constraints of the nine tables a first load would build from the feed.

    The tables are staged in a snapshot that is never committed, so nothing is
    published whatever the audit finds; the checks then run on the staged tables, whose
    files are removed afterwards.
    """
    store = SnapshotStore(spark, new_location(spark, "audit"))
    sid = store.begin()
    staged = store.stage(sid, model_plan(read_feed(spark, root)), DEPENDS)
    broken, _ = check_all(staged)
    store.reject(sid)
    store.discard(sid)
    return spark.createDataFrame(broken, "constraint_name string, violations bigint")


def rebuild_wide_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines joined back with their order, user, addresses, store, item and
    category; a missing parent gives NULLs and never drops the line."""
    s = read_state(spark, root, ["users", "addresses", "categories", "stores", "items", "orders", "order_items"])
    lines = s["order_items"]
    orders = s["orders"].select(
        "order_id",
        "user_id",
        "store_id",
        "address_id",
        "created_at",
        "paid_at",
        "payment_type",
        "order_discount",
        "order_cancellation_reason",
    )
    users = s["users"].select("user_id", "user_phone")
    delivery_address = s["addresses"].select("address_id", "address")
    store_address = s["addresses"].select(
        F.col("address_id").alias("store_address_id"), F.col("address").alias("store_address")
    )
    stores = s["stores"].select("store_id", "store_address_id")
    items = s["items"].select("item_id", "item_title", "category_id")
    categories = s["categories"].select("category_id", "category_name")

    # Parents are joined with each other first, so that the lines move only twice.
    stores = join_dimension(stores, store_address, "store_address_id", "left")
    headers = join_dimension(orders, users, "user_id", "left")
    headers = join_dimension(headers, delivery_address, "address_id", "left")
    headers = join_dimension(headers, stores, "store_id", "left")
    titles = join_dimension(items, categories, "category_id", "left")
    wide = lines.join(headers, "order_id", "left").join(titles, "item_id", "left")
    return wide.select(
        "order_item_id",
        "order_id",
        "user_id",
        "user_phone",
        "address",
        "store_id",
        "store_address",
        "created_at",
        "paid_at",
        "payment_type",
        "order_discount",
        "order_cancellation_reason",
        "item_id",
        "item_title",
        "category_name",
        "item_quantity",
        "item_price",
        "item_canceled_quantity",
        "item_replaced_id",
        "item_discount",
    )


def _pk_sql(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, {key} AS key_value, "
        f"CASE WHEN {key} IS NULL THEN 'null' ELSE 'repeated' END AS problem, count(*) AS row_count "
        f"FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"
    )


PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_pk_sql(STATE_NAMES[t.name], t.primary_key) for t in MODEL)

UNIQUE_KEY_AUDIT_SQL = """
SELECT 'known_addresses' AS table_name, address AS key_text, count(*) AS row_count
FROM known_addresses WHERE address IS NOT NULL GROUP BY address HAVING count(*) > 1
UNION ALL
SELECT 'known_categories', category_name, count(*)
FROM known_categories WHERE category_name IS NOT NULL GROUP BY category_name HAVING count(*) > 1
UNION ALL
SELECT 'known_order_lines', order_id || '|' || item_id, count(*)
FROM known_order_lines WHERE order_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY order_id, item_id HAVING count(*) > 1
UNION ALL
SELECT 'known_deliveries', order_id || '|' || driver_id || '|' || strftime(started_at, '%Y-%m-%d %H:%M:%S.%f'), count(*)
FROM known_deliveries WHERE order_id IS NOT NULL AND driver_id IS NOT NULL AND started_at IS NOT NULL
GROUP BY order_id, driver_id, started_at HAVING count(*) > 1"""


def _fk_sql(child: str, column: str, child_key: str, parent: str, parent_key: str) -> str:
    return (
        f"SELECT '{child}.{column}' AS ref_column, c.{child_key} AS child_key, c.{column} AS missing "
        f"FROM {child} c WHERE c.{column} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{column})"
    )


FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    _fk_sql(STATE_NAMES[t.name], fk.column, t.primary_key, STATE_NAMES[fk.parent], fk.parent_key)
    for t in MODEL
    for fk in t.references
)

WIDE_ORDER_LINES_SQL = """
SELECT l.order_item_id, l.order_id, o.user_id, u.user_phone, a.address, o.store_id, sa.address AS store_address,
       o.created_at, o.paid_at, o.payment_type, o.order_discount, o.order_cancellation_reason,
       l.item_id, p.item_title, c.category_name, l.item_quantity, l.item_price, l.item_canceled_quantity,
       l.item_replaced_id, l.item_discount
FROM known_order_lines l
LEFT JOIN known_orders o ON o.order_id = l.order_id
LEFT JOIN known_users u ON u.user_id = o.user_id
LEFT JOIN known_addresses a ON a.address_id = o.address_id
LEFT JOIN known_stores s ON s.store_id = o.store_id
LEFT JOIN known_addresses sa ON sa.address_id = s.store_address_id
LEFT JOIN known_products p ON p.item_id = l.item_id
LEFT JOIN known_categories c ON c.category_id = p.category_id"""


def _first_load_audit_sql() -> str:
    built = {
        "users": loads.USERS_LOADED_SQL,
        "drivers": loads.DRIVERS_LOADED_SQL,
        "addresses": loads.ADDRESSES_LOADED_SQL,
        "categories": loads.CATEGORIES_LOADED_SQL,
        "stores": loads.STORES_LOADED_SQL,
        "items": loads.ITEMS_LOADED_SQL,
        "orders": loads.ORDERS_LOADED_SQL,
        "order_items": loads.ORDER_ITEMS_LOADED_SQL,
        "deliveries": loads.DELIVERIES_LOADED_SQL,
    }
    ctes = ",\n".join(f"t_{name} AS (SELECT * FROM ({sql}))" for name, sql in built.items())
    checks = []
    for t in MODEL:
        k = t.primary_key
        checks.append(
            f"SELECT '{t.name}.{k}' AS constraint_name, sum(n) AS violations FROM "
            f"(SELECT {k}, count(*) AS n FROM t_{t.name} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1)"
        )
    for t in MODEL:
        groups = [[c] for c in t.unique] if t.name in ("addresses", "categories") else ([list(t.unique)] if t.unique else [])
        for cols in groups:
            present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            checks.append(
                f"SELECT '{t.name}.{','.join(cols)}', sum(n) FROM (SELECT count(*) AS n FROM t_{t.name} "
                f"WHERE {present} GROUP BY {', '.join(cols)} HAVING count(*) > 1)"
            )
    for t in MODEL:
        for fk in t.references:
            checks.append(
                f"SELECT '{t.name}.{fk.column}', count(*) FROM t_{t.name} c WHERE c.{fk.column} IS NOT NULL "
                f"AND NOT EXISTS (SELECT 1 FROM t_{fk.parent} p WHERE p.{fk.parent_key} = c.{fk.column})"
            )
    union = "\nUNION ALL\n".join(checks)
    return f"WITH {ctes}\nSELECT * FROM ({union}) WHERE violations > 0"


FIRST_LOAD_AUDIT_SQL = _first_load_audit_sql()
