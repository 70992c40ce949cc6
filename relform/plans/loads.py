"""Jobs over a folder of tables: each function takes a session and the folder holding
``delivery_feed`` (and, for refreshes, the current model under its state names) and
returns one model table.

``load_*`` build a table on an empty target; ``refresh_*`` upsert the feed into the
existing table.  The table is written whole, its keys and references are checked, and
only then is it published and read back; a failed check publishes nothing.  The tables
it refers to are not built for that: the ids they will hold follow from the feed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from relform.plans import tables as t
from relform.plans.model import audit
from relform.sources.catalog import read_feed, read_state
from relform.sources.snapshot import SnapshotStore
from relform.sources.work import new_location


def _published(
    spark: SparkSession, name: str, build: Callable[[], DataFrame], parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Write the table, check it against ``parents``, publish it and read it back."""
    store = SnapshotStore(spark, new_location(spark, "model"))
    store.publish({name: lambda _: build()}, audit=lambda written: audit(written, parents))
    return store.read(store.latest(), [name])[name]


def load_users(spark: SparkSession, root: str) -> DataFrame:
    """users on an empty target: one row per user with the winning phone."""
    return _published(spark, "users", lambda: t.users_table(read_feed(spark, root)))


def load_drivers(spark: SparkSession, root: str) -> DataFrame:
    """drivers on an empty target; rows without a driver id are skipped."""
    return _published(spark, "drivers", lambda: t.drivers_table(read_feed(spark, root)))


def load_addresses(spark: SparkSession, root: str) -> DataFrame:
    """The address dictionary with dense ids in order of first arrival."""
    return _published(spark, "addresses", lambda: t.addresses_table(read_feed(spark, root)))


def load_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category dictionary with dense ids in order of first arrival."""
    return _published(spark, "categories", lambda: t.categories_table(read_feed(spark, root)))


def load_stores(spark: SparkSession, root: str) -> DataFrame:
    """Each store with the id of its latest address text."""
    feed = read_feed(spark, root)
    addresses = t.addresses_table(feed)
    return _published(spark, "stores", lambda: t.stores_table(feed, addresses), {"addresses": addresses})


def load_items(spark: SparkSession, root: str) -> DataFrame:
    """Each item with its latest title and category id."""
    feed = read_feed(spark, root)
    categories = t.categories_table(feed)
    return _published(spark, "items", lambda: t.items_table(feed, categories), {"categories": categories})


def load_orders(spark: SparkSession, root: str) -> DataFrame:
    """One header per order with its delivery address id."""
    feed = read_feed(spark, root)
    addresses = t.addresses_table(feed)
    parents = {"addresses": addresses, "users": t.loaded_ids(feed, "users"), "stores": t.loaded_ids(feed, "stores")}
    return _published(spark, "orders", lambda: t.orders_table(feed, addresses), parents)


def load_order_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per order and item; money truncated to whole units."""
    feed = read_feed(spark, root)
    parents = {name: t.loaded_ids(feed, name) for name in ("orders", "items")}
    return _published(spark, "order_items", lambda: t.order_items_table(feed), parents)


def load_order_items_exact_money(spark: SparkSession, root: str) -> DataFrame:
    """Order lines keeping cents in price and discount, to compare with the load; not published."""
    return t.order_items_table(read_feed(spark, root), truncate_money=False)


def load_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery attempt; attempts with a NULL key part are appended."""
    feed = read_feed(spark, root)
    parents = {name: t.loaded_ids(feed, name) for name in ("orders", "drivers")}
    return _published(spark, "deliveries", lambda: t.deliveries_table(feed), parents)


def load_deliveries_nulls_equal(spark: SparkSession, root: str) -> DataFrame:
    """Idempotent delivery load, to compare with the load: NULL key parts compare equal; not published."""
    return t.deliveries_table(read_feed(spark, root), nulls_distinct=False)


def rerun_deliveries_twice(spark: SparkSession, root: str) -> DataFrame:
    """The delivery load applied twice to an empty table, without ids: incomplete
    keys multiply with every run while complete keys stay as after the first."""
    feed = read_feed(spark, root)
    once = t.deliveries_table(feed)
    twice = t.deliveries_table(feed, known=once)
    return twice.drop("delivery_id")


def refresh_users(spark: SparkSession, root: str) -> DataFrame:
    """Known users take the feed's winning phones; new users are added."""
    state = read_state(spark, root, ["users"])
    return _published(spark, "users", lambda: t.users_table(read_feed(spark, root), state["users"]))


def refresh_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Known couriers take the feed's winning phones; new couriers are added."""
    state = read_state(spark, root, ["drivers"])
    return _published(spark, "drivers", lambda: t.drivers_table(read_feed(spark, root), state["drivers"]))


def refresh_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Known addresses keep their ids; new texts get the next ones."""
    state = read_state(spark, root, ["addresses"])
    return _published(spark, "addresses", lambda: t.addresses_table(read_feed(spark, root), state["addresses"]))


def refresh_categories(spark: SparkSession, root: str) -> DataFrame:
    """Known categories keep their ids; new names get the next ones."""
    state = read_state(spark, root, ["categories"])
    return _published(spark, "categories", lambda: t.categories_table(read_feed(spark, root), state["categories"]))


def refresh_stores(spark: SparkSession, root: str) -> DataFrame:
    """Stores take their latest address; stores the feed gives none stay."""
    state = read_state(spark, root, ["stores", "addresses"])
    feed = read_feed(spark, root)
    addresses = t.addresses_table(feed, state["addresses"])
    return _published(
        spark, "stores", lambda: t.stores_table(feed, addresses, state["stores"]), {"addresses": addresses}
    )


def refresh_items(spark: SparkSession, root: str) -> DataFrame:
    """Items take their latest title and category; items the feed gives none stay."""
    state = read_state(spark, root, ["items", "categories"])
    feed = read_feed(spark, root)
    categories = t.categories_table(feed, state["categories"])
    return _published(
        spark, "items", lambda: t.items_table(feed, categories, state["items"]), {"categories": categories}
    )


def refresh_orders(spark: SparkSession, root: str) -> DataFrame:
    """A later header replaces all values of an order; orders without one stay."""
    state = read_state(spark, root, ["orders", "addresses", "users", "stores"])
    feed = read_feed(spark, root)
    addresses = t.addresses_table(feed, state["addresses"])
    parents = {"addresses": addresses} | {n: t.loaded_ids(feed, n, state[n]) for n in ("users", "stores")}
    return _published(spark, "orders", lambda: t.orders_table(feed, addresses, state["orders"]), parents)


def refresh_order_items(spark: SparkSession, root: str) -> DataFrame:
    """The latest row of a line wins whole; lines the feed does not mention stay."""
    state = read_state(spark, root, ["order_items", "orders", "items"])
    feed = read_feed(spark, root)
    parents = {name: t.loaded_ids(feed, name, state[name]) for name in ("orders", "items")}
    return _published(spark, "order_items", lambda: t.order_items_table(feed, state["order_items"]), parents)


def _refreshed_deliveries(spark: SparkSession, root: str, nulls_distinct: bool) -> DataFrame:
    state = read_state(spark, root, ["deliveries", "orders", "drivers"])
    feed = read_feed(spark, root)
    parents = {name: t.loaded_ids(feed, name, state[name]) for name in ("orders", "drivers")}
    return _published(
        spark, "deliveries", lambda: t.deliveries_table(feed, state["deliveries"], nulls_distinct), parents
    )


def refresh_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Attempts with a complete key update the known ones; all others are appended."""
    return _refreshed_deliveries(spark, root, nulls_distinct=True)


def refresh_deliveries_nulls_equal(spark: SparkSession, root: str) -> DataFrame:
    """The refresh that can be repeated: NULL key parts compare equal, so nothing multiplies."""
    return _refreshed_deliveries(spark, root, nulls_distinct=False)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, registered as views under their
# names.  Tests compare each job above with the statement computing the same
# table.  Each statement states the rule row by row with windows, independently
# of the aggregations the jobs use.

_FEED = """feed AS (
  SELECT dense_rank() OVER (ORDER BY source_file) - 1 AS b, file_row AS r, *
  FROM delivery_feed
)"""


def _phones(key: str, phone: str, known: str | None) -> str:
    seed = f"\n  UNION ALL SELECT -1, {key}, {phone}, -1 FROM {known}" if known else ""
    return f"""WITH {_FEED},
pairs AS (
  SELECT b, {key}, {phone}, min(r) AS r FROM feed WHERE {key} IS NOT NULL GROUP BY b, {key}, {phone}{seed}
)
SELECT {key}, {phone} FROM pairs
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY b DESC, r DESC) = 1"""


def _addresses(known: bool) -> str:
    absent = "AND NOT EXISTS (SELECT 1 FROM known_addresses k WHERE k.address = cells.address)" if known else ""
    start = "(SELECT coalesce(max(address_id), 0) FROM known_addresses)" if known else "0"
    keep = "\n  UNION ALL SELECT address_id, address FROM known_addresses" if known else ""
    return f"""cells AS (
  SELECT b, 0 AS c, r, address_text AS address FROM feed
  UNION ALL SELECT b, 1 AS c, r, store_address AS address FROM feed
),
entries AS (
  SELECT * FROM (SELECT address, b, c, r FROM cells WHERE address IS NOT NULL {absent}
                 QUALIFY row_number() OVER (PARTITION BY address ORDER BY b, c, r) = 1)
  UNION ALL
  SELECT * FROM (SELECT address, b, c, r FROM cells WHERE address IS NULL
                 QUALIFY row_number() OVER (PARTITION BY b ORDER BY c, r) = 1)
),
addr AS (
  SELECT {start} + row_number() OVER (ORDER BY b, c, r) AS address_id, address FROM entries{keep}
)"""


def _categories(known: bool) -> str:
    absent = (
        "AND NOT EXISTS (SELECT 1 FROM known_categories k WHERE k.category_name = feed.item_category)" if known else ""
    )
    start = "(SELECT coalesce(max(category_id), 0) FROM known_categories)" if known else "0"
    keep = "\n  UNION ALL SELECT category_id, category_name FROM known_categories" if known else ""
    return f"""entries AS (
  SELECT * FROM (SELECT item_category AS category_name, b, r FROM feed WHERE item_category IS NOT NULL {absent}
                 QUALIFY row_number() OVER (PARTITION BY item_category ORDER BY b, r) = 1)
  UNION ALL
  SELECT * FROM (SELECT item_category AS category_name, b, r FROM feed WHERE item_category IS NULL
                 QUALIFY row_number() OVER (PARTITION BY b ORDER BY r) = 1)
),
cat AS (
  SELECT {start} + row_number() OVER (ORDER BY b, r) AS category_id, category_name FROM entries{keep}
)"""


def _stores(known: bool) -> str:
    keep = "\nUNION ALL SELECT * FROM known_stores WHERE store_id NOT IN (SELECT store_id FROM st)" if known else ""
    return f"""WITH {_FEED},
{_addresses(known)},
sp AS (SELECT DISTINCT b, store_id, store_address FROM feed WHERE store_address IS NOT NULL),
sl AS (SELECT * FROM sp QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY b DESC) = 1),
st AS (SELECT sl.store_id, a.address_id AS store_address_id FROM sl JOIN addr a ON a.address = sl.store_address)
SELECT * FROM st{keep}"""


def _items(known: bool) -> str:
    keep = "\nUNION ALL SELECT * FROM known_products WHERE item_id NOT IN (SELECT item_id FROM it)" if known else ""
    return f"""WITH {_FEED},
{_categories(known)},
ip AS (SELECT DISTINCT b, item_id, item_title, item_category FROM feed WHERE item_category IS NOT NULL),
il AS (SELECT * FROM ip QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY b DESC) = 1),
it AS (SELECT il.item_id, c.category_id, il.item_title FROM il JOIN cat c ON c.category_name = il.item_category)
SELECT * FROM it{keep}"""


def _orders(known: bool) -> str:
    keep = "\nUNION ALL SELECT * FROM known_orders WHERE order_id NOT IN (SELECT order_id FROM o)" if known else ""
    return f"""WITH {_FEED},
{_addresses(known)},
oh AS (
  SELECT DISTINCT b, order_id, user_id, store_id, address_text, created_at, paid_at, payment_type,
         CAST(CASE WHEN isnan(order_discount) THEN NULL ELSE order_discount END AS DECIMAL(28,6)) AS order_discount,
         order_cancellation_reason
  FROM feed WHERE address_text IS NOT NULL
),
ol AS (SELECT * FROM oh QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY b DESC) = 1),
o AS (
  SELECT ol.order_id, ol.user_id, ol.store_id, a.address_id, ol.created_at, ol.paid_at, ol.payment_type,
         ol.order_discount, ol.order_cancellation_reason
  FROM ol JOIN addr a ON a.address = ol.address_text
)
SELECT * FROM o{keep}"""


def _order_items(known: bool, truncate: bool = True) -> str:
    def money(c: str) -> str:
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
        return f"CAST(trunc({v}) AS DECIMAL(28,6))" if truncate else f"CAST({v} AS DECIMAL(28,6))"

    seed = (
        """
  UNION ALL
  SELECT -1, -1, order_id, item_id, item_quantity, item_price, item_canceled_quantity, item_replaced_id,
         item_discount, order_item_id
  FROM known_order_lines WHERE order_id IS NOT NULL AND item_id IS NOT NULL"""
        if known
        else ""
    )
    start = "(SELECT coalesce(max(order_item_id), 0) FROM known_order_lines)" if known else "0"
    keep = (
        "\nUNION ALL SELECT * FROM known_order_lines WHERE order_id IS NULL OR item_id IS NULL" if known else ""
    )
    return f"""WITH {_FEED},
lines AS (
  SELECT b, r, order_id, item_id, CAST(item_quantity AS INT) AS item_quantity, {money("item_price")} AS item_price,
         CAST(item_canceled_quantity AS INT) AS item_canceled_quantity,
         CAST(CASE WHEN isnan(item_replaced_id) THEN NULL ELSE item_replaced_id END AS BIGINT) AS item_replaced_id,
         {money("item_discount")} AS item_discount, CAST(NULL AS BIGINT) AS kid
  FROM feed{seed}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, item_id ORDER BY b DESC, r DESC) AS rn,
         min({{'b': b, 'r': r}}) OVER (PARTITION BY order_id, item_id) AS fp,
         max(kid) OVER (PARTITION BY order_id, item_id) AS known_id
  FROM lines
)
SELECT CASE WHEN known_id IS NOT NULL THEN known_id
            ELSE {start} + row_number() OVER (PARTITION BY known_id IS NULL ORDER BY fp.b, fp.r) END AS order_item_id,
       order_id, item_id, item_quantity, item_price, item_canceled_quantity, item_replaced_id, item_discount
FROM ranked WHERE rn = 1{keep}"""


_TUPLES = """tuples AS (
  SELECT b, order_id, driver_id, delivery_started_at AS started_at, delivered_at AS finished_at,
         canceled_at AS cancelled_at, min(r) AS r
  FROM feed GROUP BY b, order_id, driver_id, delivery_started_at, delivered_at, canceled_at
)"""


def _deliveries(known: bool, twice: bool = False) -> str:
    seed = (
        """
  UNION ALL
  SELECT -1, order_id, driver_id, started_at, finished_at, cancelled_at, -1, delivery_id FROM known_deliveries
  WHERE order_id IS NOT NULL AND driver_id IS NOT NULL AND started_at IS NOT NULL"""
        if known
        else ""
    )
    start = "(SELECT coalesce(max(delivery_id), 0) FROM known_deliveries)" if known else "0"
    keep = (
        """
UNION ALL SELECT * FROM known_deliveries
WHERE order_id IS NULL OR driver_id IS NULL OR started_at IS NULL"""
        if known
        else ""
    )
    body = f"""WITH {_FEED},
{_TUPLES},
complete AS (
  SELECT b, order_id, driver_id, started_at, finished_at, cancelled_at, r, CAST(NULL AS BIGINT) AS kid FROM tuples
  WHERE order_id IS NOT NULL AND driver_id IS NOT NULL AND started_at IS NOT NULL{seed}
),
merged AS (
  SELECT order_id, driver_id, started_at, finished_at, cancelled_at, fp, known_id FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, driver_id, started_at ORDER BY b DESC, r DESC) AS rn,
           min({{'b': b, 'r': r}}) OVER (PARTITION BY order_id, driver_id, started_at) AS fp,
           max(kid) OVER (PARTITION BY order_id, driver_id, started_at) AS known_id
    FROM complete) WHERE rn = 1
),
incomplete AS (
  SELECT order_id, driver_id, started_at, finished_at, cancelled_at, {{'b': b, 'r': r}} AS fp,
         CAST(NULL AS BIGINT) AS known_id
  FROM tuples WHERE order_id IS NULL OR driver_id IS NULL OR started_at IS NULL
)"""
    if twice:
        return (
            body
            + """
SELECT order_id, driver_id, started_at, finished_at, cancelled_at FROM merged
UNION ALL SELECT order_id, driver_id, started_at, finished_at, cancelled_at FROM incomplete
UNION ALL SELECT order_id, driver_id, started_at, finished_at, cancelled_at FROM incomplete"""
        )
    return (
        body
        + f""",
rows AS (SELECT * FROM merged UNION ALL SELECT * FROM incomplete)
SELECT CASE WHEN known_id IS NOT NULL THEN known_id
            ELSE {start} + row_number() OVER (PARTITION BY known_id IS NULL ORDER BY fp.b, fp.r) END AS delivery_id,
       order_id, driver_id, started_at, finished_at, cancelled_at
FROM rows{keep}"""
    )


def _deliveries_nulls_equal(known: bool) -> str:
    seed = (
        """
  UNION ALL
  SELECT -1, -1, order_id, driver_id, started_at, finished_at, cancelled_at, delivery_id
  FROM (SELECT * FROM known_deliveries
        QUALIFY row_number() OVER (PARTITION BY order_id, driver_id, started_at ORDER BY delivery_id) = 1)"""
        if known
        else ""
    )
    start = "(SELECT coalesce(max(delivery_id), 0) FROM known_deliveries)" if known else "0"
    keep = (
        """
UNION ALL SELECT * FROM (SELECT * FROM known_deliveries
  QUALIFY row_number() OVER (PARTITION BY order_id, driver_id, started_at ORDER BY delivery_id) > 1)"""
        if known
        else ""
    )
    return f"""WITH {_FEED},
{_TUPLES},
attempts AS (
  SELECT b, r, order_id, driver_id, started_at, finished_at, cancelled_at, CAST(NULL AS BIGINT) AS kid
  FROM tuples{seed}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, driver_id, started_at ORDER BY b DESC, r DESC) AS rn,
         min({{'b': b, 'r': r}}) OVER (PARTITION BY order_id, driver_id, started_at) AS fp,
         max(kid) OVER (PARTITION BY order_id, driver_id, started_at) AS known_id
  FROM attempts
)
SELECT CASE WHEN known_id IS NOT NULL THEN known_id
            ELSE {start} + row_number() OVER (PARTITION BY known_id IS NULL ORDER BY fp.b, fp.r) END AS delivery_id,
       order_id, driver_id, started_at, finished_at, cancelled_at
FROM ranked WHERE rn = 1{keep}"""


USERS_LOADED_SQL = _phones("user_id", "user_phone", None)
USERS_REFRESHED_SQL = _phones("user_id", "user_phone", "known_users")
DRIVERS_LOADED_SQL = _phones("driver_id", "driver_phone", None)
DRIVERS_REFRESHED_SQL = _phones("driver_id", "driver_phone", "known_drivers")
ADDRESSES_LOADED_SQL = f"WITH {_FEED},\n{_addresses(False)}\nSELECT * FROM addr"
ADDRESSES_REFRESHED_SQL = f"WITH {_FEED},\n{_addresses(True)}\nSELECT * FROM addr"
CATEGORIES_LOADED_SQL = f"WITH {_FEED},\n{_categories(False)}\nSELECT * FROM cat"
CATEGORIES_REFRESHED_SQL = f"WITH {_FEED},\n{_categories(True)}\nSELECT * FROM cat"
STORES_LOADED_SQL = _stores(False)
STORES_REFRESHED_SQL = _stores(True)
ITEMS_LOADED_SQL = _items(False)
ITEMS_REFRESHED_SQL = _items(True)
ORDERS_LOADED_SQL = _orders(False)
ORDERS_REFRESHED_SQL = _orders(True)
ORDER_ITEMS_LOADED_SQL = _order_items(False)
ORDER_ITEMS_EXACT_MONEY_SQL = _order_items(False, truncate=False)
ORDER_ITEMS_REFRESHED_SQL = _order_items(True)
DELIVERIES_LOADED_SQL = _deliveries(False)
DELIVERIES_REFRESHED_SQL = _deliveries(True)
DELIVERIES_RERUN_TWICE_SQL = _deliveries(False, twice=True)
DELIVERIES_NULLS_EQUAL_LOADED_SQL = _deliveries_nulls_equal(False)
DELIVERIES_NULLS_EQUAL_REFRESHED_SQL = _deliveries_nulls_equal(True)
