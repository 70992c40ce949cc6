"""Column sets, types and keys of the delivery feed and of the nine-table model.

The feed is wide and denormalised: one row per order line and delivery attempt as
exported in one drop file.  The model is relational: users, drivers, addresses,
categories, stores, items, orders, order items and deliveries, linked by primary,
unique and foreign keys.  Everything here is plain data so that the operators stay
generic and the table loads can be read against it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(28, 6)
"""Money and discounts.  Spark's bare DECIMAL is (10,0); 22 integer digits and 6
decimals hold every value the feed carries."""

# Position of a feed row: rank of its drop file by name, then its row in the file.
BATCH = "src_batch"
ROW = "src_row"
POS = (BATCH, ROW)

# Columns of a combined feed table that names each row's drop file and row.
SOURCE_FILE = "source_file"
FILE_ROW = "file_row"

# The 24 feed columns every load needs, with the type each one takes in the model.
FEED_TYPES: dict[str, T.DataType] = {
    "order_id": T.LongType(),
    "user_id": T.LongType(),
    "user_phone": T.StringType(),
    "address_text": T.StringType(),
    "created_at": T.TimestampNTZType(),
    "paid_at": T.TimestampNTZType(),
    "payment_type": T.StringType(),
    "order_discount": MONEY,
    "order_cancellation_reason": T.StringType(),
    "store_id": T.LongType(),
    "store_address": T.StringType(),
    "item_id": T.LongType(),
    "item_title": T.StringType(),
    "item_category": T.StringType(),
    "item_quantity": T.IntegerType(),
    "item_price": MONEY,
    "item_canceled_quantity": T.IntegerType(),
    "item_replaced_id": T.LongType(),
    "item_discount": MONEY,
    "driver_id": T.LongType(),
    "driver_phone": T.StringType(),
    "delivery_started_at": T.TimestampNTZType(),
    "delivered_at": T.TimestampNTZType(),
    "canceled_at": T.TimestampNTZType(),
}
FEED_COLUMNS = tuple(FEED_TYPES)

# Feed columns that drop files store as floats and that may hold NaN.
FLOAT_COLUMNS = ("order_discount", "item_price", "item_discount", "item_replaced_id")

FEED_SCHEMA = T.StructType(
    [T.StructField(BATCH, T.IntegerType(), False), T.StructField(ROW, T.LongType(), False)]
    + [T.StructField(name, dtype, True) for name, dtype in FEED_TYPES.items()]
)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class Table:
    name: str
    schema: T.StructType
    primary_key: str
    unique: tuple[str, ...] = ()
    references: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, S, TS, I = T.LongType(), T.StringType(), T.TimestampNTZType(), T.IntegerType()

USERS = Table("users", _struct(("user_id", L), ("user_phone", S)), "user_id")
DRIVERS = Table("drivers", _struct(("driver_id", L), ("driver_phone", S)), "driver_id")
ADDRESSES = Table("addresses", _struct(("address_id", L), ("address", S)), "address_id", ("address",))
CATEGORIES = Table(
    "categories", _struct(("category_id", L), ("category_name", S)), "category_id", ("category_name",)
)
STORES = Table(
    "stores",
    _struct(("store_id", L), ("store_address_id", L)),
    "store_id",
    references=(ForeignKey("store_address_id", "addresses", "address_id"),),
)
ITEMS = Table(
    "items",
    _struct(("item_id", L), ("category_id", L), ("item_title", S)),
    "item_id",
    references=(ForeignKey("category_id", "categories", "category_id"),),
)
ORDERS = Table(
    "orders",
    _struct(
        ("order_id", L),
        ("user_id", L),
        ("store_id", L),
        ("address_id", L),
        ("created_at", TS),
        ("paid_at", TS),
        ("payment_type", S),
        ("order_discount", MONEY),
        ("order_cancellation_reason", S),
    ),
    "order_id",
    references=(
        ForeignKey("user_id", "users", "user_id"),
        ForeignKey("store_id", "stores", "store_id"),
        ForeignKey("address_id", "addresses", "address_id"),
    ),
)
ORDER_ITEMS = Table(
    "order_items",
    _struct(
        ("order_item_id", L),
        ("order_id", L),
        ("item_id", L),
        ("item_quantity", I),
        ("item_price", MONEY),
        ("item_canceled_quantity", I),
        ("item_replaced_id", L),
        ("item_discount", MONEY),
    ),
    "order_item_id",
    ("order_id", "item_id"),
    (
        ForeignKey("order_id", "orders", "order_id"),
        ForeignKey("item_id", "items", "item_id"),
        ForeignKey("item_replaced_id", "items", "item_id"),
    ),
)
DELIVERIES = Table(
    "deliveries",
    _struct(
        ("delivery_id", L),
        ("order_id", L),
        ("driver_id", L),
        ("started_at", TS),
        ("finished_at", TS),
        ("cancelled_at", TS),
    ),
    "delivery_id",
    ("order_id", "driver_id", "started_at"),
    (
        ForeignKey("order_id", "orders", "order_id"),
        ForeignKey("driver_id", "drivers", "driver_id"),
    ),
)

# Parents before children: the order in which tables are built and delivered.
MODEL: tuple[Table, ...] = (
    USERS,
    DRIVERS,
    ADDRESSES,
    CATEGORIES,
    STORES,
    ITEMS,
    ORDERS,
    ORDER_ITEMS,
    DELIVERIES,
)
TABLES: dict[str, Table] = {t.name: t for t in MODEL}
TABLE_NAMES = tuple(TABLES)

# Names under which an existing state is stored next to a feed.
STATE_NAMES = {
    "users": "known_users",
    "drivers": "known_drivers",
    "addresses": "known_addresses",
    "categories": "known_categories",
    "stores": "known_stores",
    "items": "known_products",
    "orders": "known_orders",
    "order_items": "known_order_lines",
    "deliveries": "known_deliveries",
}
