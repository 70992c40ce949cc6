"""Named tables in a folder: the feed and a model state stored next to it.

A folder holds one Parquet table per name (``<root>/<name>.parquet``): the combined
feed ``delivery_feed`` and, for an existing model, the nine tables under their state
names (``known_users``, ``known_products`` for items, ``known_order_lines`` for
order items, ...).  Tables are conformed to the model schema when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relform.functions.frames import conform
from relform.schema import SOURCE_FILE, STATE_NAMES, TABLES
from relform.sources.feed import conform_columns, feed_from_table, read_feed_table

FEED_TABLE = "delivery_feed"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The typed, positioned feed of the combined ``delivery_feed`` table."""
    return feed_from_table(spark, table_path(root, FEED_TABLE))


def read_feed_values(spark: SparkSession, root: str) -> DataFrame:
    """The typed feed with each row's drop file, for jobs that need no order of rows."""
    return conform_columns(read_feed_table(spark, table_path(root, FEED_TABLE)), keep=(SOURCE_FILE,))


def as_model(df: DataFrame, table: str) -> DataFrame:
    """``df`` with exactly the model table's columns and types."""
    return conform(df, TABLES[table].schema)


def read_state(spark: SparkSession, root: str, tables=None) -> dict[str, DataFrame]:
    """The existing model stored under its state names, keyed by model table name."""
    names = tables or list(STATE_NAMES)
    return {t: as_model(read_table(spark, root, STATE_NAMES[t]), t) for t in names}


def state_paths(root: str, tables=None) -> dict[str, str]:
    """Paths of the existing model's tables, keyed by model table name."""
    return {t: table_path(root, STATE_NAMES[t]) for t in (tables or list(STATE_NAMES))}
