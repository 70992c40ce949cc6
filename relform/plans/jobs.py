"""Whole-model jobs over a folder of tables: a first load, a refresh of the stored
state and publishing a snapshot.  Each returns one row per table with the row count
read back from the snapshot it published.

Snapshots go to a new folder below the session's shared working folder
(``spark.checkpoint.dir``); nothing is published unless every table was written and
every constraint holds.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.functions.scalars import render
from relform.operators.keys import next_id
from relform.plans import loads
from relform.plans.model import counts_frame, normalize, refresh
from relform.schema import MODEL, STATE_NAMES, TABLE_NAMES, TABLES, TS, Table
from relform.sources.catalog import read_feed, read_state, read_table, state_paths
from relform.sources.snapshot import SnapshotStore
from relform.sources.work import new_location


def model_store(spark: SparkSession) -> SnapshotStore:
    """A snapshot store in a folder that no earlier run used."""
    return SnapshotStore(spark, new_location(spark, "model"))


def first_load_model(spark: SparkSession, root: str) -> DataFrame:
    """Normalise the whole feed into the nine tables on an empty target."""
    counts = normalize(read_feed(spark, root), model_store(spark))
    return counts_frame(spark, counts)


def refresh_model(spark: SparkSession, root: str) -> DataFrame:
    """Apply the feed to the stored state: inserts and updates, ids unchanged.

    The stored tables are adopted (by reference, not copied) as the store's first
    snapshot; the refresh reads them from there, as it would read the last complete
    snapshot of an earlier run.
    """
    store = model_store(spark)
    store.adopt(state_paths(root))
    counts = refresh(read_feed(spark, root), store)
    return counts_frame(spark, counts)


def _apart(old: DataFrame, new: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``new`` that ``old`` may hold, and those whose key is above all of ``old``.

    Generated ids of inserted rows are, so most of these rows need no join to be told apart.
    """
    above = F.coalesce(F.col(key) > next_id(old, key), F.lit(False))
    return new.where(~above), new.where(above)


def change_counts(old: DataFrame, new: DataFrame, key: str, name: str) -> DataFrame:
    """Rows of ``new`` that are inserted, updated or unchanged against ``old`` by
    primary key, and rows of ``old`` that ``new`` lacks (deleted).  One full outer
    join on the key, without the rows whose key is above all of ``old``; values compare
    NULL-safely."""
    values = [c for c in old.columns if c != key]
    o = old.select(key, F.struct(*values).alias("_old"), F.lit(True).alias("_in_old"))
    shared, added = _apart(old, new, key)
    n = shared.select(key, F.struct(*values).alias("_new"), F.lit(True).alias("_in_new"))
    both = o.join(n, key, "full_outer")
    in_old, in_new = F.col("_in_old").isNotNull(), F.col("_in_new").isNotNull()
    same = F.col("_old").eqNullSafe(F.col("_new"))
    kind = F.when(~in_old, "inserted").when(~in_new, "deleted").when(same, "unchanged").otherwise("updated")
    kinds = both.select(kind.alias("kind")).unionAll(added.select(F.lit("inserted")))

    def count(kind):
        return F.sum(F.when(F.col("kind") == kind, 1).otherwise(0)).cast("long").alias(kind)

    return kinds.agg(*map(count, ("inserted", "updated", "unchanged", "deleted"))).select(F.lit(name).alias("table_name"), "*")


def _refreshed(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The stored tables, and the same after a refresh into a store of its own."""
    store = model_store(spark)
    store.adopt(state_paths(root))
    refresh(read_feed(spark, root), store)
    return read_state(spark, root), store.read(store.latest(), TABLE_NAMES)


def refresh_changes(spark: SparkSession, root: str) -> DataFrame:
    """What a refresh of the stored model with the feed would change, per table:
    rows inserted, updated, unchanged and deleted (always 0, a refresh never deletes).

    The refresh runs into a scratch snapshot store; the stored tables are untouched.
    """
    old, new = _refreshed(spark, root)
    parts = [change_counts(old[t.name], new[t.name], t.primary_key, t.name) for t in MODEL]
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        rows = list(pool.map(lambda df: tuple(df.first()), parts))
    return spark.createDataFrame(
        rows, "table_name string, inserted bigint, updated bigint, unchanged bigint, deleted bigint"
    )


def changed_values(old: DataFrame, new: DataFrame, table: Table) -> DataFrame:
    """One row per value that ``new`` inserts or updates against ``old``, both as text.

    An inserted row gives every column but its key, an updated one the columns that differ.
    """
    key, values = table.primary_key, [c for c in table.columns if c != table.primary_key]
    types = {f.name: f.dataType for f in table.schema.fields}
    before = old.select(key, F.struct(*values).alias("_old"))
    shared, added = (rows.select(key, F.struct(*values).alias("_new")) for rows in _apart(old, new, key))
    none = F.lit(None).cast(before.schema["_old"].dataType).alias("_old")
    both = shared.join(before, key, "left").unionByName(added.select("*", none))
    inserted = F.col("_old").isNull()
    cells = F.array(*(
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(inserted, "insert").otherwise("update").alias("change"),
            render(F.col(f"_old.{c}"), types[c]).alias("old_value"),
            render(F.col(f"_new.{c}"), types[c]).alias("new_value"),
            (inserted | ~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))).alias("differs"),
        )
        for c in values
    ))
    rows = both.select(F.lit(table.name).alias("table_name"), F.col(key).alias("row_id"), F.inline(cells))
    return rows.where("differs").drop("differs")


def refresh_change_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every value a refresh inserts or updates, old and new, so that a consumer can
    replicate only the difference.  Published whole, after the refreshed model passed
    its audit."""
    old, new = _refreshed(spark, root)
    changes = reduce(DataFrame.unionByName, (changed_values(old[t.name], new[t.name], t) for t in MODEL))
    store = model_store(spark)
    store.publish({"changes": changes})
    return store.read(store.latest())["changes"]


def publish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Persist the stored model as one new snapshot and count its tables read back."""
    names = [STATE_NAMES[t] for t in TABLE_NAMES]
    store = model_store(spark)
    counts = store.publish({n: read_table(spark, root, n) for n in names})
    return counts_frame(spark, counts, names)


def _counts_sql(statements: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in statements.items()
    )


FIRST_LOAD_COUNTS_SQL = _counts_sql(
    {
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
)

REFRESHED_SQL = {
    "users": loads.USERS_REFRESHED_SQL,
    "drivers": loads.DRIVERS_REFRESHED_SQL,
    "addresses": loads.ADDRESSES_REFRESHED_SQL,
    "categories": loads.CATEGORIES_REFRESHED_SQL,
    "stores": loads.STORES_REFRESHED_SQL,
    "items": loads.ITEMS_REFRESHED_SQL,
    "orders": loads.ORDERS_REFRESHED_SQL,
    "order_items": loads.ORDER_ITEMS_REFRESHED_SQL,
    "deliveries": loads.DELIVERIES_REFRESHED_SQL,
}

REFRESH_COUNTS_SQL = _counts_sql(REFRESHED_SQL)

SNAPSHOT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{STATE_NAMES[t]}' AS table_name, count(*) AS row_count FROM {STATE_NAMES[t]}" for t in TABLE_NAMES
)


def _change_sql(name: str, key: str, refreshed: str, known: str) -> str:
    return f"""SELECT '{name}' AS table_name,
       count(*) FILTER (WHERE o.{key} IS NULL) AS inserted,
       count(*) FILTER (WHERE o.{key} IS NOT NULL AND n.{key} IS NOT NULL AND n IS DISTINCT FROM o) AS updated,
       count(*) FILTER (WHERE o.{key} IS NOT NULL AND n.{key} IS NOT NULL AND n IS NOT DISTINCT FROM o) AS unchanged,
       count(*) FILTER (WHERE n.{key} IS NULL) AS deleted
FROM ({refreshed}) n FULL OUTER JOIN {known} o ON n.{key} = o.{key}"""


REFRESH_CHANGES_SQL = "\nUNION ALL\n".join(
    _change_sql(name, TABLES[name].primary_key, sql, STATE_NAMES[name]) for name, sql in REFRESHED_SQL.items()
)


def _changed_values_sql(table: Table) -> str:
    def text(c: str, dtype) -> str:
        return f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')" if dtype == TS else f"CAST({c} AS VARCHAR)"

    key = table.primary_key
    columns = "\nUNION ALL\n".join(
        f"""SELECT '{table.name}' AS table_name, n.{key} AS row_id, '{f.name}' AS column_name,
       CASE WHEN o.{key} IS NULL THEN 'insert' ELSE 'update' END AS change,
       {text(f"o.{f.name}", f.dataType)} AS old_value, {text(f"n.{f.name}", f.dataType)} AS new_value
FROM refreshed n LEFT JOIN {STATE_NAMES[table.name]} o ON n.{key} = o.{key}
WHERE o.{key} IS NULL OR n.{f.name} IS DISTINCT FROM o.{f.name}"""
        for f in table.schema.fields
        if f.name != key
    )
    return f"SELECT * FROM (WITH refreshed AS MATERIALIZED ({REFRESHED_SQL[table.name]})\n{columns})"


REFRESH_CHANGE_ROWS_SQL = "\nUNION ALL\n".join(_changed_values_sql(t) for t in MODEL)
