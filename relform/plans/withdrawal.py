"""Take a drop file back out of the model, as if it had never arrived.

Only rows with a key that the file holds can differ.  They are built again from the state
before the feed and the other files, and keep the ids they have now.  All other rows are
taken over.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.operators.keys import next_id
from relform.operators.merge import split_on_null_key, upsert_last_wins
from relform.plans import tables as t
from relform.plans.jobs import REFRESHED_SQL, model_store
from relform.plans.model import DEPENDS, RENAMINGS, WITHDRAWN, audit, refresh
from relform.schema import BATCH, DELIVERIES, MODEL, ORDER_ITEMS, POS, SOURCE_FILE, TABLE_NAMES, TABLES, Table
from relform.sources.catalog import as_model, read_feed, state_paths
from relform.sources.snapshot import SnapshotStore
from relform.sources.work import materialize

CHANGES = "withdrawal_changes"

Rows = tuple[DataFrame, DataFrame]
"""Current rows that the withdrawn file may have made or changed, and the same rows without it."""


def appended_by(rows: DataFrame, arrivals: DataFrame, columns: Sequence[str], id_column: str, batch: int) -> DataFrame:
    """Those of ``rows`` that the file ranked ``batch`` appended.

    ``arrivals`` are the positioned feed rows that each became one of ``rows``.  Ids were given in
    order of arrival, so of equal rows the nth id belongs to the nth arrival.
    """
    nth = lambda order: F.row_number().over(Window.partitionBy(*columns).orderBy(*order))
    arrived = arrivals.select(BATCH, *[F.col(c).alias(f"_{c}") for c in columns], nth(POS).alias("_arrival"))
    arrived = arrived.where(F.col(BATCH) == batch)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns] + [F.col("_nth") == F.col("_arrival")]
    return rows.withColumn("_nth", nth([id_column])).join(arrived, reduce(lambda a, b: a & b, same), "left_semi").select(rows.columns)


def _entries(table: Table, text: str, entries: Callable, feed: DataFrame, batch: int, known: DataFrame, now: DataFrame) -> Rows:
    """Dictionary entries that the file brought: its new texts, and one for its missing texts."""
    key = table.primary_key
    new = now.where(F.col(key) > next_id(known, key))
    brought = new.join(entries(feed.where(F.col(BATCH) == batch)), text, "left_semi").select(new.columns)
    missing = entries(feed).where(F.col(text).isNull())
    unnamed = appended_by(new.where(F.col(text).isNull()), missing, [text], key, batch)
    others = entries(feed.where(F.col(BATCH) != batch))
    return brought.unionByName(unnamed), brought.join(others, text, "left_semi").select(now.columns)


def _with_keys_of(file: DataFrame, keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Picks the rows with ``keys`` that ``file`` holds.

    The keys are stored: they are few against all rows, and only their measured size lets Spark
    send them to the rows instead of shuffling the rows.
    """
    held = materialize(file.select(*keys).distinct(), "keys")
    return lambda rows: rows.join(held, list(keys), "left_semi")


def _keyed(key: str, build: Callable, feed: DataFrame, batch: int, known: DataFrame, now: DataFrame) -> Rows:
    """Rows of the file's keys, built again by ``build(feed, known)``."""
    of_file = _with_keys_of(feed.where(F.col(BATCH) == batch), [key])
    return of_file(now), build(of_file(feed.where(F.col(BATCH) != batch)), of_file(known))


def _merged(
    table: Table, keys: list[str], values: list[str], arrivals: Callable, feed: DataFrame, batch: int, known: DataFrame, now: DataFrame
) -> Rows:
    """Rows of a table with generated ids and a key that may have NULL parts.  ``arrivals(feed)``
    are the positioned rows that a feed brings to it."""
    complete, incomplete = split_on_null_key(now, keys)
    appended = split_on_null_key(arrivals(feed), keys)[1]
    # Rows of other orders cannot share a key with the file.
    of_orders = _with_keys_of(feed.where(F.col(BATCH) == batch), ["order_id"])
    arrived = split_on_null_key(arrivals(of_orders(feed)), keys)[0]
    of_file = _with_keys_of(arrived.where(F.col(BATCH) == batch), keys)
    merged = upsert_last_wins(of_file(known), of_file(arrived.where(F.col(BATCH) != batch)), keys, values)
    current, key = of_file(complete).select(now.columns), table.primary_key
    new = incomplete.where(F.col(key) > next_id(known, key))
    gone = appended_by(new, appended, [*keys, *values], key, batch)
    return current.unionByName(gone), merged.join(current.select(key, *keys), keys).select(now.columns)


def _touched(name: str, feed: DataFrame, batch: int, known: DataFrame, now: DataFrame, built: Mapping[str, DataFrame]) -> Rows:
    at = (feed, batch, known, now)
    match name:
        case "addresses":
            return _entries(TABLES[name], "address", t.address_entries, *at)
        case "categories":
            return _entries(TABLES[name], "category_name", t.category_entries, *at)
        case "users":
            return _keyed("user_id", t.users_table, *at)
        case "drivers":
            return _keyed("driver_id", t.drivers_table, *at)
        case "stores":
            return _keyed("store_id", lambda rows, old: t.stores_table(rows, built["addresses"], old), *at)
        case "items":
            return _keyed("item_id", lambda rows, old: t.items_table(rows, built["categories"], old), *at)
        case "orders":
            return _keyed("order_id", lambda rows, old: t.orders_table(rows, built["addresses"], old), *at)
        case "order_items":
            return _merged(ORDER_ITEMS, ["order_id", "item_id"], t.LINE_VALUES, t.line_rows, *at)
        case _:
            return _merged(DELIVERIES, t.DELIVERY_KEY, ["finished_at", "cancelled_at"], t.delivery_tuples, *at)


def _changes(table: Table, now: DataFrame, without: DataFrame) -> DataFrame:
    """``table_name``, ``row_id`` and ``change`` of the rows of ``now`` that differ."""
    key, values = table.primary_key, [c for c in table.columns if c != table.primary_key]
    left = without.select(key, F.struct(*values).alias("_without"))
    both = now.select(key, F.struct(*values).alias("_now")).join(left, key, "left")
    change = F.when(F.col("_without").isNull(), "removed").when(~F.col("_without").eqNullSafe(F.col("_now")), "restored")
    return both.select(F.lit(table.name).alias("table_name"), F.col(key).alias("row_id"), change.alias("change")).where("change IS NOT NULL")


def withdraw(store: SnapshotStore, base: dict, feed: DataFrame, file: str) -> DataFrame:
    """Take ``file`` out of the latest snapshot and publish the corrected state, or nothing if it
    violates a constraint, as when other rows refer to what only this file brought.

    ``feed`` holds all drop files applied since the snapshot ``base``.  The file's name is stored
    with the model, and later refreshes skip the file.  Returns one row per changed row:
    ``table_name``, ``row_id`` and ``change``, ``removed`` or ``restored``.
    """
    latest = store.latest()
    held = store.read(latest)
    if RENAMINGS in held:
        raise ValueError("addresses were renamed; withdraw the file from a state before that")
    names = store.spark.createDataFrame([(file,)], f"{SOURCE_FILE} string")
    if WITHDRAWN in held:
        feed = feed.join(held[WITHDRAWN], SOURCE_FILE, "left_anti")
        names = names.unionByName(held[WITHDRAWN])
    found = feed.where(F.col(SOURCE_FILE) == file).select(BATCH).first()
    if found is None:
        raise ValueError(f"the feed has no drop file {file}, or it is withdrawn already")
    before = store.read(base, TABLE_NAMES)
    parts: dict[str, Rows] = {}

    def corrected(table: Table) -> Callable[[Mapping[str, DataFrame]], DataFrame]:
        def build(built: Mapping[str, DataFrame]) -> DataFrame:
            now = as_model(held[table.name], table.name)
            touched, without = _touched(table.name, feed, found[0], as_model(before[table.name], table.name), now, built)
            parts[table.name] = materialize(touched, "touched"), materialize(without, "without")
            others = now.join(parts[table.name][0].select(table.primary_key), table.primary_key, "left_anti")
            return others.unionByName(parts[table.name][1]).select(*table.columns)

        return build

    def changes(_: Mapping[str, DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, (_changes(table, *parts[table.name]) for table in MODEL))

    taken_over = {n: store.layout(latest, n) for n in held if n not in (*TABLE_NAMES, WITHDRAWN, CHANGES)}
    store.publish(
        {**{table.name: corrected(table) for table in MODEL}, **taken_over, WITHDRAWN: names, CHANGES: changes},
        audit=lambda written: audit({n: written[n] for n in TABLE_NAMES}),
        depends={**DEPENDS, CHANGES: TABLE_NAMES},
    )
    return store.read(store.latest(), [CHANGES])[CHANGES]


def withdraw_drop_file(spark: SparkSession, root: str, file: str | None = None) -> DataFrame:
    """Refresh the stored model with the feed, then take one drop file back out, by default the
    middle one by name.  Returns what :func:`withdraw` changed."""
    store, feed = model_store(spark), read_feed(spark, root)
    store.adopt(state_paths(root))
    base = store.latest()
    refresh(feed, store)
    if file is None:
        middle = (feed.agg(F.max(BATCH)).first()[0] + 1) // 2
        file = feed.where(F.col(BATCH) == middle).select(SOURCE_FILE).first()[0]
    return withdraw(store, base, feed, file)


def _state_sql(feed: str) -> str:
    """The nine refreshed tables, with texts in place of generated ids of other tables."""
    sql = {n: s.replace("delivery_feed", feed) for n, s in REFRESHED_SQL.items()}
    texts = {"stores": ("store_address_id", "addresses", "address"), "items": ("category_id", "categories", "category_name"), "orders": ("address_id", "addresses", "address")}
    parts = []
    for name in ("addresses", "categories", *[n for n in sql if n not in ("addresses", "categories")]):
        body = sql[name]
        if name in texts:
            column, parent, text = texts[name]
            body = f"SELECT r.* EXCLUDE ({column}), d.{text} AS text FROM ({body}) r LEFT JOIN {feed}_{parent} d ON d.{TABLES[parent].primary_key} = r.{column}"
        parts.append(f"{feed}_{name} AS MATERIALIZED ({body})")
    return ",\n".join(parts)


def _difference_sql(name: str, keys: Sequence[str]) -> str:
    key = TABLES[name].primary_key
    generated = f" EXCLUDE ({key})" if key not in keys else ""
    matched = " AND ".join(f"n.{k} = o.{k}" for k in keys)
    return f"""SELECT '{name}' AS table_name, n.{key} AS row_id, CASE WHEN o.{key} IS NULL THEN 'removed' ELSE 'restored' END AS change
FROM delivery_feed_{name} n LEFT JOIN kept_feed_{name} o ON {matched}
WHERE {" AND ".join(f"n.{k} IS NOT NULL" for k in keys)}
  AND (o.{key} IS NULL OR (SELECT x FROM (SELECT n.*{generated}) x) IS DISTINCT FROM (SELECT x FROM (SELECT o.*{generated}) x))"""


def _appended_sql(name: str, missing: str, known: str, arrivals: str) -> str:
    """Rows appended for a NULL: their ids follow the order of arrival."""
    key = TABLES[name].primary_key
    return f"""SELECT '{name}', {key}, 'removed'
FROM (SELECT {key}, row_number() OVER (ORDER BY {key}) AS nth FROM delivery_feed_{name}
      WHERE ({missing}) AND {key} > (SELECT max({key}) FROM {known}))
JOIN (SELECT source_file, row_number() OVER (ORDER BY source_file, r) AS nth FROM ({arrivals})) USING (nth)
WHERE source_file IN (FROM gone)"""


WITHDRAWN_FILE_SQL = "\nUNION ALL\n".join([
    f"""WITH gone AS (
  SELECT source_file FROM (SELECT DISTINCT source_file FROM delivery_feed)
  QUALIFY row_number() OVER (ORDER BY source_file) - 1 = count(*) OVER () // 2
),
kept_feed AS (SELECT * FROM delivery_feed WHERE source_file NOT IN (FROM gone)),
{_state_sql("delivery_feed")},
{_state_sql("kept_feed")}
""" + _difference_sql("users", ["user_id"]),
    _difference_sql("drivers", ["driver_id"]),
    _difference_sql("addresses", ["address"]),
    _difference_sql("categories", ["category_name"]),
    _difference_sql("stores", ["store_id"]),
    _difference_sql("items", ["item_id"]),
    _difference_sql("orders", ["order_id"]),
    _difference_sql("order_items", ["order_id", "item_id"]),
    _difference_sql("deliveries", t.DELIVERY_KEY),
    _appended_sql("addresses", "address IS NULL", "known_addresses",
                  "SELECT DISTINCT source_file, 0 AS r FROM delivery_feed WHERE address_text IS NULL OR store_address IS NULL"),
    _appended_sql("categories", "category_name IS NULL", "known_categories",
                  "SELECT DISTINCT source_file, 0 AS r FROM delivery_feed WHERE item_category IS NULL"),
    _appended_sql("deliveries", "driver_id IS NULL OR started_at IS NULL", "known_deliveries",
                  """SELECT source_file, min(file_row) AS r FROM delivery_feed WHERE driver_id IS NULL OR delivery_started_at IS NULL
      GROUP BY source_file, order_id, driver_id, delivery_started_at, delivered_at, canceled_at"""),
])
