"""The nine table loads, each a function from the typed feed (and the current table,
if any) to the new table.

``feed`` is the typed, positioned feed of :mod:`relform.sources.feed`.  ``known`` is
the table as it stands before the load, or ``None`` on an empty target.  A first load
and a refresh are the same plan: the known rows take part in each merge at a
position before every feed row.

Winners are chosen by position ``(src_batch, src_row)``:

* users, drivers, deliveries: repeated tuples inside a file count once at their
  first row, then the latest remaining tuple wins (values A, B, A in one file end
  as B);
* stores, items, orders: a file must not hold two different tuples for one key;
  the latest file wins;
* order items: no deduplication, the latest row wins whole;
* addresses, categories: dictionaries, new values get the next ids in order of
  first arrival, and each file holding a NULL adds one NULL row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relform.functions.frames import project
from relform.operators.dedup import distinct_per_batch, first_arrivals, union_columns
from relform.operators.joins import lookup_key
from relform.operators.keys import arrival_ids, dense_ids, next_id
from relform.operators.merge import (
    insert_if_absent,
    latest_strict,
    upsert_last_wins,
    upsert_nullable_key,
    upsert_rows,
)
from relform.schema import (
    BATCH,
    DELIVERIES,
    DRIVERS,
    ITEMS,
    ORDER_ITEMS,
    ORDERS,
    POS,
    ROW,
    STORES,
    USERS,
)
from relform.sources.feed import EXACT_DISCOUNT, UNITS
from relform.sources.work import materialize


def users_table(feed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per user with the phone of the latest remaining (user, phone) pair."""
    pairs = distinct_per_batch(feed, ["user_id", "user_phone"])
    return upsert_last_wins(known, pairs, ["user_id"], ["user_phone"]).select(*USERS.columns)


def drivers_table(feed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per non-NULL driver id with its winning phone; NULL ids are skipped."""
    pairs = distinct_per_batch(feed.where(F.col("driver_id").isNotNull()), ["driver_id", "driver_phone"])
    return upsert_last_wins(known, pairs, ["driver_id"], ["driver_phone"]).select(*DRIVERS.columns)


def _dictionary(
    entries: DataFrame, id_col: str, value: str, known: DataFrame | None, only_new: bool, last_id: int | None = None
) -> DataFrame:
    new = insert_if_absent(known, entries, [value])
    numbered = dense_ids(new, POS, id_col, next_id(known, id_col) if last_id is None else last_id).select(id_col, value)
    return numbered if known is None or only_new else known.select(id_col, value).unionByName(numbered)


def address_entries(feed: DataFrame) -> DataFrame:
    """First arrival of every address text: delivery addresses of a file come before
    its store addresses; one NULL entry per file holding a NULL in either column."""
    cells = union_columns(feed, ["address_text", "store_address"], "address")
    return first_arrivals(cells, "address")


def addresses_table(
    feed: DataFrame, known: DataFrame | None = None, only_new: bool = False, last_id: int | None = None
) -> DataFrame:
    """The address dictionary: known rows unchanged, unseen texts appended with the next
    ids in arrival order.  With ``only_new`` just the rows to append.  New ids follow ``last_id``
    if entries with higher ids than those of ``known`` were in use before."""
    entries = address_entries(feed)
    return _dictionary(entries, "address_id", "address", known, only_new, last_id)


def category_entries(feed: DataFrame) -> DataFrame:
    """First arrival of every category name, and one NULL entry per file holding a NULL."""
    cells = feed.select(BATCH, ROW, F.col("item_category").alias("category_name"))
    return first_arrivals(cells, "category_name")


def categories_table(feed: DataFrame, known: DataFrame | None = None, only_new: bool = False) -> DataFrame:
    """The category dictionary of ``item_category``, like :func:`addresses_table`."""
    return _dictionary(category_entries(feed), "category_id", "category_name", known, only_new)


def store_addresses(feed: DataFrame) -> DataFrame:
    """Per store, the address text of the latest file naming one (never NULL); two
    texts for one store in one file fail the job."""
    rows = feed.where(F.col("store_address").isNotNull())
    return latest_strict(rows, ["store_id"], ["store_address"], "store")


def stores_table(feed: DataFrame, addresses: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Each store pointing at the id of its latest address text."""
    latest = store_addresses(feed)
    updates = lookup_key(latest, addresses, "store_address", "address", "address_id", "store_address_id")
    return upsert_rows(known, updates.select(*STORES.columns), ["store_id"])


def items_table(feed: DataFrame, categories: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Each item with the title and category id of the latest file naming a category."""
    rows = feed.where(F.col("item_category").isNotNull())
    latest = latest_strict(rows, ["item_id"], ["item_title", "item_category"], "item")
    updates = lookup_key(latest, categories, "item_category", "category_name", "category_id", "category_id")
    return upsert_rows(known, updates.select(*ITEMS.columns), ["item_id"])


ORDER_HEADER = [
    "user_id",
    "store_id",
    "address_text",
    "created_at",
    "paid_at",
    "payment_type",
    "order_discount",
    "order_cancellation_reason",
]


def order_headers(feed: DataFrame) -> DataFrame:
    """One header per order from the latest file that gives it a delivery address; two
    headers for one order in one file fail the job, even if only rounding hides it."""
    rows = feed.where(F.col("address_text").isNotNull())
    return latest_strict(rows, ["order_id"], [*ORDER_HEADER, EXACT_DISCOUNT], "order").drop(EXACT_DISCOUNT)


def orders_table(feed: DataFrame, addresses: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per order; a later file replaces all eight non-key columns."""
    headers = order_headers(feed)
    updates = lookup_key(headers, addresses, "address_text", "address", "address_id", "address_id")
    return upsert_rows(known, updates.select(*ORDERS.columns), ["order_id"], cluster="order_id")


LINE_VALUES = ["item_quantity", "item_price", "item_canceled_quantity", "item_replaced_id", "item_discount"]


def line_rows(feed: DataFrame, truncate_money: bool = True) -> DataFrame:
    """The positioned order lines of the feed, with :data:`LINE_VALUES`."""
    price, discount = ("item_price", "item_discount")
    return feed.select(
        BATCH,
        ROW,
        "order_id",
        "item_id",
        "item_quantity",
        F.col(UNITS[price] if truncate_money else price).alias(price),
        "item_canceled_quantity",
        "item_replaced_id",
        F.col(UNITS[discount] if truncate_money else discount).alias(discount),
    )


def order_items_table(
    feed: DataFrame, known: DataFrame | None = None, truncate_money: bool = True, last_id: int | None = None
) -> DataFrame:
    """One row per (order, item): the latest feed row gives every value.

    No deduplication, so quantities of repeated lines are not summed.  With
    ``truncate_money`` price and discount lose their fraction, toward zero.  Known
    lines keep their id; new keys are numbered by their first position.  A line
    with a NULL key part never matches, as under a database unique key.  If ``known``
    holds only a part of the table, ``last_id`` is the largest id of the whole.
    """
    out = upsert_nullable_key(
        known,
        line_rows(feed, truncate_money),
        ["order_id", "item_id"],
        LINE_VALUES,
        "order_item_id",
        next_id(known, "order_item_id") if last_id is None else last_id,
        materialize=materialize,
        number=arrival_ids,
        cluster="order_id",
    )
    return out.select(*ORDER_ITEMS.columns)


DELIVERY_KEY = ["order_id", "driver_id", "started_at"]

# Feed columns of a delivery attempt and their names in the model.
ATTEMPT_COLUMNS = {
    BATCH: BATCH,
    ROW: ROW,
    "order_id": "order_id",
    "driver_id": "driver_id",
    "delivery_started_at": "started_at",
    "delivered_at": "finished_at",
    "canceled_at": "cancelled_at",
}


def delivery_tuples(feed: DataFrame) -> DataFrame:
    """Distinct delivery tuples per file at their first row, in model column names."""
    return distinct_per_batch(project(feed, ATTEMPT_COLUMNS), ["order_id", "driver_id", "started_at", "finished_at", "cancelled_at"])


def deliveries_table(
    feed: DataFrame, known: DataFrame | None = None, nulls_distinct: bool = True, last_id: int | None = None
) -> DataFrame:
    """One row per delivery attempt on the key (order_id, driver_id, started_at).

    Repeated tuples inside a file count once at their first row, and the latest
    remaining tuple of a key gives finished_at and cancelled_at.  With
    ``nulls_distinct`` (a database unique key) a tuple with a NULL key part never
    matches and becomes its own row in every file holding it.  Without it, NULL key
    parts compare equal and every key gets one row.  Known rows keep their ids; new
    rows are numbered by their first position, after ``last_id`` if ``known`` holds only
    a part of the table.
    """
    attempts = delivery_tuples(feed)
    out = upsert_nullable_key(
        known,
        attempts,
        DELIVERY_KEY,
        ["finished_at", "cancelled_at"],
        "delivery_id",
        next_id(known, "delivery_id") if last_id is None else last_id,
        nulls_distinct=nulls_distinct,
        materialize=materialize,
        number=arrival_ids,
        cluster="order_id",
    )
    return out.select(*DELIVERIES.columns)


# Per table, its key and the feed column that must hold a value for a row to create it.
CREATED_BY = {
    "users": ("user_id", "user_id"),
    "drivers": ("driver_id", "driver_id"),
    "stores": ("store_id", "store_address"),
    "items": ("item_id", "item_category"),
    "orders": ("order_id", "address_text"),
}


def loaded_ids(feed: DataFrame, table: str, known: DataFrame | None = None) -> DataFrame:
    """The keys ``table`` holds once ``feed`` is applied, without building the table."""
    key, needed = CREATED_BY[table]
    ids = feed.where(F.col(needed).isNotNull()).select(key)
    if known is not None:
        ids = ids.unionByName(known.select(key))
    return ids.distinct()
