"""Erase contact data of customers who stopped ordering, in the model and in the drop files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.constraints import ConstraintViolation
from relform.operators.joins import join_dimension
from relform.plans import loads
from relform.plans.jobs import model_store
from relform.plans.model import audit
from relform.schema import ADDRESSES, USERS
from relform.sources.catalog import FEED_TABLE, read_feed_values, read_state, table_path
from relform.sources.feed import read_feed_table
from relform.sources.work import materialize

INACTIVE_AFTER_DAYS = 60


def active_users(orders: DataFrame, days: int) -> DataFrame:
    """Users of ``orders`` (``user_id``, ``created_at``) who ordered at most ``days`` before the newest order."""
    since = orders.agg((F.max("created_at") - F.expr(f"INTERVAL {int(days)} DAYS")).cast("string")).first()[0]
    return orders.where(F.col("created_at") >= F.lit(since).cast("timestamp_ntz")).select("user_id").distinct()


def _erased_text() -> Column:
    return F.concat(F.lit("erased "), F.col("address_id").cast("string"))


def redacted_feed(raw: DataFrame, active: DataFrame, erased: DataFrame) -> DataFrame:
    """Feed rows with phones of active users only, and each ``erased`` address replaced by its mark."""
    known = active.select(F.col("user_id").alias("_active_id"))
    marks = erased.select(F.col("address").alias("_address"), _erased_text().alias("_mark"))
    joined = raw.join(known, F.col("user_id") == F.col("_active_id"), "left").join(marks, F.col("address_text") == F.col("_address"), "left")
    return joined.withColumns({
        "user_phone": F.when(F.col("_active_id").isNotNull(), F.col("user_phone")),
        "address_text": F.coalesce("_mark", "address_text"),
    }).select(raw.columns)


def erase_inactive_customers(spark: SparkSession, root: str, days: int = INACTIVE_AFTER_DAYS) -> DataFrame:
    """Erase phones of users without an order in the last ``days``, and addresses that neither an
    active user nor a store has.

    The refreshed users and addresses and the drop files' rows are published together without
    the erased values, or not at all, so that loading those rows again brings nothing back.
    Returns each erased phone's user and each erased address, with the feed rows that held it.
    """
    users, addresses = loads.refresh_users(spark, root), loads.refresh_addresses(spark, root)
    state = read_state(spark, root, ["orders", "stores", "addresses"])
    feed = read_feed_values(spark, root)
    ordered = state["orders"].select("user_id", "created_at").unionAll(feed.select("user_id", "created_at"))
    active = materialize(active_users(ordered, days), "active-users")

    ids = state["orders"].join(active, "user_id", "left_semi").select("address_id").unionAll(state["stores"].select("store_address_id"))
    used = (
        join_dimension(ids.distinct(), state["addresses"], "address_id").select("address")
        .unionAll(feed.join(active, "user_id", "left_semi").select("address_text"))
        .unionAll(feed.select("store_address"))
    )
    used = materialize(used.where("address IS NOT NULL").distinct(), "used-addresses")
    unused = addresses.where("address IS NOT NULL").join(used, "address", "left_anti")
    erased = materialize(unused.select("address_id", "address"), "erased-addresses")

    inactive_phones = lambda rows: rows.where("user_phone IS NOT NULL").join(active, "user_id", "left_anti")
    phones = inactive_phones(users).select("user_id", F.lit(0).alias("n")).unionAll(inactive_phones(feed).select("user_id", F.lit(1).alias("n")))
    held = feed.groupBy(F.col("address_text").alias("address")).agg(F.count(F.lit(1)).alias("n"))
    listed = phones.groupBy(F.lit("users").alias("table_name"), F.col("user_id").alias("row_id")).agg(F.sum("n").alias("feed_rows")).unionAll(
        erased.join(held, "address", "left").select(F.lit("addresses"), "address_id", F.coalesce("n", F.lit(0)))
    )

    kept_phones = users.join(active.withColumn("active", F.lit(True)), "user_id", "left")
    clean_users = kept_phones.withColumn("user_phone", F.when(F.col("active"), F.col("user_phone")))
    marks = erased.select("address_id", _erased_text().alias("mark"))
    clean_addresses = addresses.join(marks, "address_id", "left").withColumn("address", F.coalesce("mark", "address"))

    def check(written: dict[str, DataFrame]) -> dict[str, int]:
        texts = written["addresses"].where(F.col("address") != _erased_text()).select("address")
        allowed = used.unionAll(marks.select("mark"))
        delivered = written[FEED_TABLE].where("address_text IS NOT NULL").select(F.col("address_text").alias("address"))
        left = {
            "phones of inactive users": inactive_phones(written["users"]).select("user_id").unionAll(
                inactive_phones(written[FEED_TABLE]).select("user_id")
            ),
            "unused addresses": texts.join(used, "address", "left_anti").unionAll(delivered.join(allowed, "address", "left_anti")),
        }
        for what, rows in left.items():
            if not rows.isEmpty():
                raise ConstraintViolation(f"{what} are still there after erasing them")
        return audit({name: written[name] for name in ("users", "addresses")})

    store = model_store(spark)
    store.publish({
        "users": clean_users.select(*USERS.columns),
        "addresses": clean_addresses.select(*ADDRESSES.columns),
        FEED_TABLE: redacted_feed(read_feed_table(spark, table_path(root, FEED_TABLE)), active, erased),
        "erased": listed,
    }, audit=check)
    return store.read(store.latest(), ["erased"])["erased"]


ERASED_CONTACTS_SQL = f"""WITH seen AS (SELECT user_id, created_at FROM known_orders UNION ALL SELECT user_id, created_at FROM delivery_feed),
active AS (SELECT DISTINCT user_id FROM seen WHERE created_at >= (SELECT max(created_at) FROM seen) - INTERVAL 60 DAY),
used AS (
  SELECT address_text AS address FROM delivery_feed WHERE user_id IN (FROM active)
  UNION SELECT address FROM known_orders JOIN known_addresses USING (address_id) WHERE user_id IN (FROM active)
  UNION SELECT store_address FROM delivery_feed
  UNION SELECT address FROM known_stores JOIN known_addresses ON address_id = store_address_id
)
SELECT 'users' AS table_name, user_id AS row_id,
       (SELECT count(*) FROM delivery_feed f WHERE f.user_id = p.user_id AND user_phone IS NOT NULL) AS feed_rows
FROM (SELECT user_id FROM ({loads.USERS_REFRESHED_SQL}) WHERE user_phone IS NOT NULL
      UNION SELECT user_id FROM delivery_feed WHERE user_phone IS NOT NULL) p
WHERE user_id NOT IN (FROM active)
UNION ALL
SELECT 'addresses', address_id, (SELECT count(*) FROM delivery_feed f WHERE f.address_text = a.address)
FROM ({loads.ADDRESSES_REFRESHED_SQL}) a
WHERE address IS NOT NULL AND NOT EXISTS (FROM used u WHERE u.address = a.address)"""
