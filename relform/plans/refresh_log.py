"""What each drop file changed in the stored model, found in one pass over the whole feed.

Applying the files one by one would take a refresh for each.  Here every table gives one row
per file and key: the values that the file leaves behind.  In the order of the files, with
the stored rows before them, each row is compared with the one before it of the same key.  The
number of Spark jobs does not depend on the number of files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.functions.scalars import not_null_all
from relform.operators.dedup import distinct_per_batch
from relform.operators.merge import insert_if_absent
from relform.plans import tables as t
from relform.plans.jobs import model_store
from relform.plans.model import apply_feed
from relform.schema import BATCH, ROW, SOURCE_FILE, TABLE_NAMES
from relform.sources.catalog import read_feed, read_state, state_paths

LOG = "refresh_log"


def changes_by_file(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per file (``src_batch``), how many keys it ``inserted`` and ``updated``.

    ``rows`` are the positioned rows of the files, after the stored ones at position -1; the last
    row of a file and key gives the values that the file leaves behind.  Every step takes the rows
    of a key in order, so they are shuffled once.
    """
    order = Window.partitionBy(*keys).orderBy(BATCH, ROW)
    value = F.struct(*values)
    left = rows.select(*keys, BATCH, ROW, value.alias("now"), F.lead(BATCH).over(order).alias("next"))
    versions = left.where(F.col("next").isNull() | (F.col("next") > F.col(BATCH))).select(
        BATCH, "now", F.lag("now").over(order).alias("earlier"), F.row_number().over(order).alias("nth")
    )
    return versions.where(F.col(BATCH) >= 0).groupBy(BATCH).agg(
        F.count_if(F.col("nth") == 1).alias("inserted"),
        F.count_if((F.col("nth") > 1) & ~F.col("now").eqNullSafe(F.col("earlier"))).alias("updated"),
    )


def _after(known: DataFrame, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The positioned ``rows`` and, before them all, the stored ones."""
    stored = known.select(F.lit(-1).cast("int").alias(BATCH), F.lit(-1).cast("long").alias(ROW), *columns)
    return stored.unionByName(rows.select(BATCH, ROW, *columns))


def _one_per_file(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The different ``values`` of each file and key, for tables of which a file has one tuple a key.

    They are combined before the shuffle, and come out partitioned by key as the next step needs them.
    """
    found = rows.groupBy(*keys).agg(F.collect_set(F.struct(BATCH, *values)).alias("found"))
    return found.select(*keys, F.inline("found")).withColumn(ROW, F.lit(0))


def _with_text(known: DataFrame, dictionary: DataFrame, id_col: str, text: str, parent: str, value: str) -> DataFrame:
    """Stored rows with the text that their ``id_col`` means as column ``text``."""
    texts = dictionary.select(F.col(parent).alias(id_col), F.col(value).alias(text))
    return known.join(texts, id_col, "left")


def _appended(entries: DataFrame) -> DataFrame:
    return entries.groupBy(BATCH).agg(F.count(F.lit(1)).alias("inserted"), F.lit(0).cast("long").alias("updated"))


def _log_parts(feed: DataFrame, known: Mapping[str, DataFrame], merged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """:func:`changes_by_file` for each table; ``merged`` holds the dictionaries after the refresh.

    The refresh has failed before if a file has two tuples for one store, item or order.
    """
    def last(name, rows, keys, values):
        return changes_by_file(_after(known[name], rows, [*keys, *values]), keys, values)

    def single(stored, key, needed, values):
        rows = _after(stored, feed.where(F.col(needed).isNotNull()), [key, *values])
        return changes_by_file(_one_per_file(rows, [key], values), [key], values)

    users = distinct_per_batch(feed, ["user_id", "user_phone"])
    drivers = distinct_per_batch(feed.where("driver_id is not null"), ["driver_id", "driver_phone"])
    # Dictionary texts are unique, so comparing them is comparing ids.
    addresses, categories = (merged["addresses"], "address_id", "address"), (merged["categories"], "category_id", "category_name")
    stores = _with_text(known["stores"], addresses[0], "store_address_id", "store_address", *addresses[1:])
    items = _with_text(known["items"], categories[0], "category_id", "item_category", *categories[1:])
    orders = _with_text(known["orders"], addresses[0], "address_id", "address_text", *addresses[1:])
    attempts = t.delivery_tuples(feed)
    complete = not_null_all(t.DELIVERY_KEY)
    deliveries = last("deliveries", attempts.where(complete), t.DELIVERY_KEY, ["finished_at", "cancelled_at"])
    # An attempt with an incomplete key never matches another one.
    both = deliveries.unionByName(_appended(attempts.where(~complete)))
    return {
        "users": last("users", users, ["user_id"], ["user_phone"]),
        "drivers": last("drivers", drivers, ["driver_id"], ["driver_phone"]),
        "addresses": _appended(insert_if_absent(known["addresses"], t.address_entries(feed), ["address"])),
        "categories": _appended(insert_if_absent(known["categories"], t.category_entries(feed), ["category_name"])),
        "stores": single(stores, "store_id", "store_address", ["store_address"]),
        "items": single(items, "item_id", "item_category", ["item_title", "item_category"]),
        "orders": single(orders, "order_id", "address_text", t.ORDER_HEADER),
        "order_items": last("order_items", t.line_rows(feed), ["order_id", "item_id"], t.LINE_VALUES),
        "deliveries": both.groupBy(BATCH).agg(F.sum("inserted").alias("inserted"), F.sum("updated").alias("updated")),
    }


def refresh_log(feed: DataFrame, known: Mapping[str, DataFrame]) -> Callable[[Mapping[str, DataFrame]], DataFrame]:
    """A function of the merged tables that gives ``source_file``, ``table_name``, ``inserted``
    and ``updated`` for every file and table, 0 where a file changed nothing."""

    def log(merged: Mapping[str, DataFrame]) -> DataFrame:
        parts = _log_parts(feed, known, merged)
        found = reduce(DataFrame.unionByName, (df.withColumn("table_name", F.lit(name)) for name, df in parts.items()))
        names = F.explode(F.array(*map(F.lit, TABLE_NAMES))).alias("table_name")
        files = feed.select(SOURCE_FILE, BATCH).distinct().select("*", names)
        count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
        return files.join(found, [BATCH, "table_name"], "left").select(SOURCE_FILE, "table_name", count("inserted"), count("updated"))

    return log


def refresh_log_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the stored model with the feed and log, per drop file and table, the rows inserted
    and updated.  The new state and the log are published together or not at all."""
    store, feed = model_store(spark), read_feed(spark, root)
    store.adopt(state_paths(root))
    apply_feed(feed, store, store.latest(), extra={LOG: refresh_log(feed, read_state(spark, root))})
    return store.read(store.latest(), [LOG])[LOG]
