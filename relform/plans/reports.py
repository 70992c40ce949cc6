"""Reports that explain what a load will do or why it fails: changed phones and store
addresses, order lines that disagree, within-file conflicts, and rows that will lose
their parent.

Every report aggregates before it joins, so hot keys (a store carrying a tenth of
all rows, packaging items on every twentieth line) are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.functions.scalars import nan_to_null, to_whole_long
from relform.operators.constraints import missing_references
from relform.operators.joins import join_dimension
from relform.operators.merge import single_per_batch
from relform.plans import tables as t
from relform.schema import FILE_ROW, SOURCE_FILE
from relform.sources.catalog import FEED_TABLE, read_feed, read_state, table_path
from relform.sources.feed import EXACT_DISCOUNT, read_feed_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_feed_table(spark, table_path(root, FEED_TABLE))


def _nan_free(c: str) -> F.Column:
    return nan_to_null(F.col(c).cast("double")).alias(c)


def store_current_address(spark: SparkSession, root: str) -> DataFrame:
    """Which address text each store has now: the latest file naming one wins."""
    return t.store_addresses(read_feed(spark, root))


def store_address_changes(spark: SparkSession, root: str) -> DataFrame:
    """Known stores whose address the feed changes, with old and new texts."""
    state = read_state(spark, root, ["stores", "addresses"])
    feed_address = t.store_addresses(read_feed(spark, root)).withColumnRenamed("store_address", "feed_address")
    known = state["stores"].select("store_id", "store_address_id")
    names = state["addresses"].select(F.col("address_id").alias("store_address_id"), F.col("address").alias("old_address"))
    old = join_dimension(known, names, "store_address_id", "left").select("store_id", "old_address")
    both = old.join(feed_address, "store_id", "inner")
    return both.where(~F.col("old_address").eqNullSafe(F.col("feed_address"))).select(
        "store_id", "old_address", "feed_address"
    )


def user_phone_changes(spark: SparkSession, root: str) -> DataFrame:
    """Known users whose phone the feed changes; NULL against a value is a change."""
    state = read_state(spark, root, ["users"])
    feed_phone = t.users_table(read_feed(spark, root)).withColumnRenamed("user_phone", "feed_phone")
    known = state["users"].select("user_id", F.col("user_phone").alias("known_phone"))
    both = known.join(feed_phone, "user_id", "inner")
    return both.where(~F.col("known_phone").eqNullSafe(F.col("feed_phone"))).select("user_id", "known_phone", "feed_phone")


def repeated_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines given with two or more different value tuples across the feed."""
    raw = _raw(spark, root)
    lines = raw.select("order_id", "item_id", *[_nan_free(c) for c in t.LINE_VALUES])
    tuples = lines.groupBy("order_id", "item_id", *t.LINE_VALUES).agg(F.count(F.lit(1)).alias("rows"))
    per_key = tuples.groupBy("order_id", "item_id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("feed_rows")
    )
    return per_key.where(F.col("variants") >= 2)


def resolve_order_address_ids(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows with the id of their exact address text in the known dictionary."""
    raw = _raw(spark, root).select(SOURCE_FILE, FILE_ROW, "order_id", "address_text")
    known = read_state(spark, root, ["addresses"])["addresses"]
    ids = known.where(F.col("address").isNotNull()).select(
        F.col("address").alias("address_text"), "address_id"
    )
    return join_dimension(raw, ids, "address_text", "inner").select(SOURCE_FILE, FILE_ROW, "order_id", "address_id")


def _conflicts(rows: DataFrame, entity: str, key: str, values: list[str]) -> DataFrame:
    tuples = rows.groupBy(SOURCE_FILE, key, *values).agg(F.lit(1).alias("_one"))
    per_key = tuples.groupBy(SOURCE_FILE, key).agg(F.count(F.lit(1)).alias("variants"))
    return per_key.where(F.col("variants") >= 2).select(
        F.lit(entity).alias("entity"), SOURCE_FILE, F.col(key).cast("long").alias("entity_id"), "variants"
    )


def feed_within_file_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Stores, items and orders carrying two different values inside one drop file."""
    return within_file_conflicts(_raw(spark, root))


def within_file_conflicts(raw: DataFrame) -> DataFrame:
    """``entity``, ``source_file``, ``entity_id`` and ``variants`` of every conflict in a raw feed."""
    stores = raw.where(F.col("store_address").isNotNull()).select(SOURCE_FILE, "store_id", "store_address")
    items = raw.where(F.col("item_category").isNotNull()).select(SOURCE_FILE, "item_id", "item_title", "item_category")
    orders = raw.where(F.col("address_text").isNotNull()).select(
        SOURCE_FILE, "order_id", *[_nan_free(c) if c == "order_discount" else F.col(c) for c in t.ORDER_HEADER]
    )
    return (
        _conflicts(stores, "store", "store_id", ["store_address"])
        .unionByName(_conflicts(items, "item", "item_id", ["item_title", "item_category"]))
        .unionByName(_conflicts(orders, "order", "order_id", t.ORDER_HEADER))
    )


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of an order's header that the feed delivered, with the file that
    starts it and the file that replaces it (NULL for the current version).

    A file repeating the header before it continues that version.  Each order has at
    most one row per file here, so its window stays small however often it is sent.
    """
    feed = read_feed(spark, root).where(F.col("address_text").isNotNull())
    values = [*t.ORDER_HEADER, EXACT_DISCOUNT]
    headers = single_per_batch(feed, ["order_id", SOURCE_FILE], values, "order")
    by_file = Window.partitionBy("order_id").orderBy(SOURCE_FILE)
    header = F.struct(*values)
    starts = headers.withColumn("_starts", ~header.eqNullSafe(F.lag(header).over(by_file))).where("_starts")
    return starts.select(
        "order_id",
        F.row_number().over(by_file).cast("long").alias("version"),
        F.col(SOURCE_FILE).alias("from_file"),
        F.lead(SOURCE_FILE).over(by_file).alias("to_file"),
        *t.ORDER_HEADER,
    )


def orders_without_address(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose delivery address is NULL in every feed row."""
    raw = _raw(spark, root)
    per_order = raw.groupBy("order_id").agg(
        F.count("address_text").alias("_addressed"), F.count(F.lit(1)).alias("feed_rows")
    )
    return per_order.where(F.col("_addressed") == 0).select("order_id", "feed_rows")


def orphan_replacements(spark: SparkSession, root: str) -> DataFrame:
    """Replacement item ids that no feed row turns into an item."""
    raw = _raw(spark, root)
    dtype = raw.schema["item_replaced_id"].dataType
    replacements = raw.where(nan_to_null(F.col("item_replaced_id").cast("double")).isNotNull()).select(
        to_whole_long(F.col("item_replaced_id"), "item_replaced_id", dtype).alias("item_replaced_id")
    )
    loaded = raw.where(F.col("item_category").isNotNull()).select("item_id")
    return missing_references(replacements, "item_replaced_id", loaded, "item_id")


# Drop files are named export_YYYYMMDD_HHMM_<zone>.parquet; the stamp is when the
# export was taken.
FILE_STAMP_PATTERN = r"export_(\d{8}_\d{4})"
FILE_STAMP_FORMAT = "yyyyMMdd_HHmm"
LATE_AFTER_HOURS = 24.0


def late_orders(spark: SparkSession, root: str, after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Orders that first reach the feed more than ``after_hours`` after they were
    created: the first row (by file, then row) gives the file and created_at, the
    file's name gives when it was exported.  Files whose names carry no stamp are
    never reported."""
    feed = read_feed(spark, root)
    first = feed.groupBy("order_id").agg(
        F.min(F.struct("src_batch", "src_row", "source_file", "created_at")).alias("_first")
    )
    stamp = F.regexp_extract(F.col("first_file"), FILE_STAMP_PATTERN, 1)
    arrived = F.to_timestamp_ntz(F.when(stamp != "", stamp), F.lit(FILE_STAMP_FORMAT))
    rows = first.select(
        "order_id",
        F.col("_first.created_at").alias("created_at"),
        F.col("_first.source_file").alias("first_file"),
    ).withColumn("arrived_at", arrived)
    delay = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("arrived_at")) / F.lit(3.6e9)
    return rows.withColumn("delay_hours", delay).where(F.col("delay_hours") > F.lit(after_hours))


_F = """feed AS (
  SELECT dense_rank() OVER (ORDER BY source_file) - 1 AS b, file_row AS r, *
  FROM delivery_feed
)"""

_LATEST_STORE_ADDRESS = f"""{_F},
sp AS (SELECT DISTINCT b, store_id, store_address FROM feed WHERE store_address IS NOT NULL),
sa AS (SELECT store_id, store_address FROM sp QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY b DESC) = 1)"""

STORE_CURRENT_ADDRESS_SQL = f"WITH {_LATEST_STORE_ADDRESS}\nSELECT * FROM sa"

STORE_ADDRESS_CHANGES_SQL = f"""WITH {_LATEST_STORE_ADDRESS}
SELECT s.store_id, a.address AS old_address, sa.store_address AS feed_address
FROM known_stores s JOIN sa ON sa.store_id = s.store_id
LEFT JOIN known_addresses a ON a.address_id = s.store_address_id
WHERE a.address IS DISTINCT FROM sa.store_address"""

USER_PHONE_CHANGES_SQL = f"""WITH {_F},
pairs AS (SELECT b, user_id, user_phone, min(r) AS r FROM feed GROUP BY b, user_id, user_phone),
fp AS (SELECT user_id, user_phone AS feed_phone FROM pairs
       QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY b DESC, r DESC) = 1)
SELECT u.user_id, u.user_phone AS known_phone, fp.feed_phone
FROM known_users u JOIN fp ON fp.user_id = u.user_id
WHERE u.user_phone IS DISTINCT FROM fp.feed_phone"""

REPEATED_ORDER_LINES_SQL = """
WITH lines AS (
  SELECT order_id, item_id, item_quantity,
         CASE WHEN isnan(item_price) THEN NULL ELSE item_price END AS p,
         item_canceled_quantity,
         CASE WHEN isnan(item_replaced_id) THEN NULL ELSE item_replaced_id END AS rid,
         CASE WHEN isnan(item_discount) THEN NULL ELSE item_discount END AS d
  FROM delivery_feed
),
t AS (SELECT order_id, item_id, count(*) AS n FROM lines
      GROUP BY order_id, item_id, item_quantity, p, item_canceled_quantity, rid, d)
SELECT order_id, item_id, count(*) AS variants, sum(n)::BIGINT AS feed_rows
FROM t GROUP BY order_id, item_id HAVING count(*) >= 2"""

RESOLVED_ADDRESS_IDS_SQL = """
SELECT f.source_file, f.file_row, f.order_id, a.address_id
FROM delivery_feed f JOIN known_addresses a ON a.address = f.address_text"""

WITHIN_FILE_CONFLICTS_SQL = """
WITH s AS (SELECT DISTINCT source_file, store_id, store_address FROM delivery_feed WHERE store_address IS NOT NULL),
i AS (SELECT DISTINCT source_file, item_id, item_title, item_category FROM delivery_feed WHERE item_category IS NOT NULL),
o AS (SELECT DISTINCT source_file, order_id, user_id, store_id, address_text, created_at, paid_at, payment_type,
             CASE WHEN isnan(order_discount) THEN NULL ELSE order_discount END, order_cancellation_reason
      FROM delivery_feed WHERE address_text IS NOT NULL)
SELECT 'store' AS entity, source_file, store_id AS entity_id, count(*) AS variants FROM s GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'item', source_file, item_id, count(*) FROM i GROUP BY source_file, item_id HAVING count(*) >= 2
UNION ALL
SELECT 'order', source_file, order_id, count(*) FROM o GROUP BY source_file, order_id HAVING count(*) >= 2"""

ORDERS_WITHOUT_ADDRESS_SQL = """
SELECT order_id, count(*) AS feed_rows FROM delivery_feed GROUP BY order_id HAVING count(address_text) = 0"""

ORPHAN_REPLACEMENTS_SQL = """
WITH r AS (
  SELECT CAST(item_replaced_id AS BIGINT) AS item_replaced_id FROM delivery_feed
  WHERE item_replaced_id IS NOT NULL AND NOT isnan(item_replaced_id)
)
SELECT item_replaced_id, count(*) AS lines FROM r
WHERE item_replaced_id NOT IN (SELECT item_id FROM delivery_feed WHERE item_category IS NOT NULL)
GROUP BY item_replaced_id"""

LATE_ORDERS_SQL = f"""
WITH {_F},
first AS (
  SELECT order_id, created_at, source_file AS first_file FROM feed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY b, r) = 1
),
stamped AS (
  SELECT *, strptime(nullif(regexp_extract(first_file, 'export_(\\d{{8}}_\\d{{4}})', 1), ''), '%Y%m%d_%H%M') AS arrived_at
  FROM first
)
SELECT order_id, created_at, first_file, arrived_at,
       (epoch_us(arrived_at) - epoch_us(created_at)) / 3.6e9 AS delay_hours
FROM stamped WHERE (epoch_us(arrived_at) - epoch_us(created_at)) / 3.6e9 > {LATE_AFTER_HOURS}"""

ORDER_HISTORY_SQL = """WITH headers AS (
  SELECT DISTINCT source_file, order_id, user_id, store_id, address_text, created_at, paid_at, payment_type,
         CASE WHEN isnan(order_discount) THEN NULL ELSE order_discount END AS order_discount, order_cancellation_reason
  FROM delivery_feed WHERE address_text IS NOT NULL
),
told AS (
  SELECT *, row(user_id, store_id, address_text, created_at, paid_at, payment_type, order_discount,
                order_cancellation_reason) AS header FROM headers
),
starts AS (
  SELECT * FROM told WINDOW w AS (PARTITION BY order_id ORDER BY source_file)
  QUALIFY row_number() OVER w = 1 OR header IS DISTINCT FROM lag(header) OVER w
)
SELECT order_id, row_number() OVER w AS version, source_file AS from_file, lead(source_file) OVER w AS to_file,
       user_id, store_id, address_text, created_at, paid_at, payment_type,
       CAST(order_discount AS DECIMAL(28,6)) AS order_discount, order_cancellation_reason
FROM starts WINDOW w AS (PARTITION BY order_id ORDER BY source_file)"""
