"""Jobs that look at the feed itself: its arrival order, its typed form, and the
values that a load would reject.

Each job takes a session and the folder holding the combined ``delivery_feed``
table and returns a DataFrame; jobs that must persist their result write it into a
new folder below the session's shared working folder and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.functions.frames import normalize_missing
from relform.functions.scalars import is_fractional, nan_to_null, to_whole_long
from relform.schema import BATCH, FEED_COLUMNS, FILE_ROW, FLOAT_COLUMNS, ROW, SOURCE_FILE
from relform.sources.catalog import FEED_TABLE, read_feed, table_path
from relform.sources.feed import read_feed_table, with_positions
from relform.sources.work import new_location

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_MONEY_LIMIT = 1e22


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_feed_table(spark, table_path(root, FEED_TABLE))


def write_whole(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new ``path`` in one job and read it back.

    Spark's commit protocol publishes the files only when every task succeeded, so
    a failed write leaves no readable table behind.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def scan_feed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Each feed row's drop file, row and the file's arrival rank ``src_batch``."""
    raw = _raw(spark, root).select(SOURCE_FILE, FILE_ROW)
    return with_positions(raw).select(SOURCE_FILE, FILE_ROW, BATCH)


def conform_feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed in the model's types with arrival rank and row, written whole."""
    feed = read_feed(spark, root).select(BATCH, ROW, *FEED_COLUMNS)
    return write_whole(feed, new_location(spark, "conformed_feed"))


def normalize_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """The four float columns with NaN turned into NULL; all other values unchanged."""
    raw = _raw(spark, root).select(SOURCE_FILE, FILE_ROW, *FLOAT_COLUMNS)
    return normalize_missing(raw, FLOAT_COLUMNS)


def replacement_ids_as_long(spark: SparkSession, root: str) -> DataFrame:
    """Replacement item ids restored to 64-bit integers; a fractional one fails."""
    raw = _raw(spark, root)
    dtype = raw.schema["item_replaced_id"].dataType
    present = raw.where(nan_to_null(F.col("item_replaced_id").cast("double")).isNotNull())
    whole = to_whole_long(F.col("item_replaced_id"), "item_replaced_id", dtype)
    # Checked in a filter, so that the job also fails where only rows are counted.
    return present.where(whole.isNotNull()).select(SOURCE_FILE, FILE_ROW, whole.alias("item_replaced_id"))


def distinct_user_tuples_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (file, user, phone) tuples with their first row and occurrences."""
    raw = _raw(spark, root)
    return raw.groupBy(SOURCE_FILE, "user_id", "user_phone").agg(
        F.min(FILE_ROW).alias("first_row"), F.count(F.lit(1)).alias("occurrences")
    )


def row_problems() -> Column:
    """The names of a raw feed row's problems: values that the model cannot store.

    Problems: ``null_key`` (an order, user, store or item id is NULL),
    ``fractional_replaced_id``, ``quantity_overflow`` (outside the 32-bit range) and
    ``money_overflow`` (absolute value of 10^22 or more).  NaN and NULL alone are
    never problems.
    """

    def outside_int(c: str):
        x = F.col(c).cast("double")
        return x.isNotNull() & ~F.isnan(x) & ((x < _INT_MIN) | (x > _INT_MAX))

    def too_big(c: str):
        x = F.col(c).cast("double")
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) >= _MONEY_LIMIT)

    checks = [
        ("null_key", F.col("order_id").isNull() | F.col("user_id").isNull() | F.col("store_id").isNull() | F.col("item_id").isNull()),
        ("fractional_replaced_id", is_fractional(F.col("item_replaced_id"))),
        ("quantity_overflow", outside_int("item_quantity") | outside_int("item_canceled_quantity")),
        ("money_overflow", too_big("item_price") | too_big("item_discount") | too_big("order_discount")),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def feed_problems(raw: DataFrame) -> DataFrame:
    """One row per (feed row, problem), found in one scan."""
    return raw.select(SOURCE_FILE, FILE_ROW, F.explode(row_problems()).alias("problem"))


def validate_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that cannot be stored, written to a new quarantine table."""
    problems = feed_problems(_raw(spark, root))
    return write_whole(problems, new_location(spark, "quarantine"))


SCAN_FEED_BATCHES_SQL = """
SELECT source_file, file_row, CAST(dense_rank() OVER (ORDER BY source_file) - 1 AS INT) AS src_batch
FROM delivery_feed"""

CONFORMED_FEED_SQL = """
SELECT CAST(dense_rank() OVER (ORDER BY source_file) - 1 AS INT) AS src_batch, file_row AS src_row,
       order_id, user_id, user_phone, address_text, created_at, paid_at, payment_type,
       CAST(CASE WHEN isnan(order_discount) THEN NULL ELSE order_discount END AS DECIMAL(28,6)) AS order_discount,
       order_cancellation_reason, store_id, store_address, item_id, item_title, item_category,
       CAST(item_quantity AS INT) AS item_quantity,
       CAST(CASE WHEN isnan(item_price) THEN NULL ELSE item_price END AS DECIMAL(28,6)) AS item_price,
       CAST(item_canceled_quantity AS INT) AS item_canceled_quantity,
       CAST(CASE WHEN isnan(item_replaced_id) THEN NULL ELSE item_replaced_id END AS BIGINT) AS item_replaced_id,
       CAST(CASE WHEN isnan(item_discount) THEN NULL ELSE item_discount END AS DECIMAL(28,6)) AS item_discount,
       driver_id, driver_phone, delivery_started_at, delivered_at, canceled_at
FROM delivery_feed"""

MISSING_AS_NULL_SQL = """
SELECT source_file, file_row,
       CASE WHEN isnan(order_discount) THEN NULL ELSE order_discount END AS order_discount,
       CASE WHEN isnan(item_price) THEN NULL ELSE item_price END AS item_price,
       CASE WHEN isnan(item_discount) THEN NULL ELSE item_discount END AS item_discount,
       CASE WHEN isnan(item_replaced_id) THEN NULL ELSE item_replaced_id END AS item_replaced_id
FROM delivery_feed"""

REPLACEMENT_IDS_SQL = """
SELECT source_file, file_row, CAST(item_replaced_id AS BIGINT) AS item_replaced_id
FROM delivery_feed WHERE item_replaced_id IS NOT NULL AND NOT isnan(item_replaced_id)"""

USER_TUPLES_PER_FILE_SQL = """
SELECT source_file, user_id, user_phone, min(file_row) AS first_row, count(*) AS occurrences
FROM delivery_feed GROUP BY source_file, user_id, user_phone"""

FEED_PROBLEMS_SQL = """
SELECT source_file, file_row, 'null_key' AS problem FROM delivery_feed
WHERE order_id IS NULL OR user_id IS NULL OR store_id IS NULL OR item_id IS NULL
UNION ALL
SELECT source_file, file_row, 'fractional_replaced_id' FROM delivery_feed
WHERE item_replaced_id IS NOT NULL AND NOT isnan(item_replaced_id) AND item_replaced_id <> floor(item_replaced_id)
UNION ALL
SELECT source_file, file_row, 'quantity_overflow' FROM delivery_feed
WHERE item_quantity NOT BETWEEN -2147483648 AND 2147483647
   OR item_canceled_quantity NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT source_file, file_row, 'money_overflow' FROM delivery_feed
WHERE (NOT isnan(item_price) AND abs(item_price) >= 1e22)
   OR (NOT isnan(item_discount) AND abs(item_discount) >= 1e22)
   OR (NOT isnan(order_discount) AND abs(order_discount) >= 1e22)"""
