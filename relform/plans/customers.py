"""What orders tell about customers: who shares a household, what is bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.components import connected_components
from relform.operators.joins import join_dimension
from relform.plans.spelling_merge import reading
from relform.sources.catalog import read_feed_values, read_state
from relform.sources.work import materialize


def _contacts(rows: DataFrame, kind: str, value: Column) -> DataFrame:
    return rows.select("user_id", F.lit(kind).alias("kind"), value.alias("value")).where("user_id IS NOT NULL AND value <> ''")


def _digits(phone: str) -> Column:
    return F.regexp_replace(phone, "[^0-9]", "")


def households(users: DataFrame, contacts: DataFrame) -> DataFrame:
    """``user_id``, ``household_id`` and ``members`` for every distinct id of ``users``.

    Users with an equal ``kind`` and ``value`` in ``contacts`` share a household, directly or
    through others; its id is the smallest of theirs.  All who share a value are linked to the
    smallest user among them, so a value gives as many links as it has users.
    """
    shared = materialize(contacts.select("user_id", "kind", "value").distinct(), "contacts")
    first = shared.groupBy("kind", "value").agg(F.min("user_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = shared.join(first, ["kind", "value"]).where("user_id <> first_id")
    roots = connected_components(links.select(F.col("user_id").alias("a"), F.col("first_id").alias("b")).distinct())
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    grouped = join_dimension(roots, sizes, "root").withColumnRenamed("node", "user_id")
    return users.select("user_id").distinct().join(grouped, "user_id", "left").select(
        "user_id", F.coalesce("root", "user_id").alias("household_id"), F.coalesce("members", F.lit(1)).alias("members")
    )


def customer_households(spark: SparkSession, root: str) -> DataFrame:
    """Households of all customers, stored or delivered, by phone and delivery address.

    Phones are compared by their digits, addresses without regard to case and white space;
    earlier phones and addresses count like current ones.
    """
    state = read_state(spark, root, ["users", "orders", "addresses"])
    feed = read_feed_values(spark, root)
    ordered_to = join_dimension(state["orders"].select("user_id", "address_id"), state["addresses"], "address_id")
    contacts = (
        _contacts(state["users"], "phone", _digits("user_phone"))
        .unionAll(_contacts(feed, "phone", _digits("user_phone")))
        .unionAll(_contacts(feed, "address", reading(F.col("address_text"))))
        .unionAll(_contacts(ordered_to, "address", reading(F.col("address"))))
    )
    ids = [rows.select("user_id") for rows in (state["users"], state["orders"], feed)]
    return households(ids[0].unionAll(ids[1]).unionAll(ids[2]).where("user_id IS NOT NULL"), contacts)


PAIRS_PER_TASK = 250_000
"""About as many pairs of items a task counts, so that its memory does not grow with the orders."""


def pairs_in_orders(lines: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Each pair of items that an order of ``lines`` (``order_id``, ``item_id``) holds, with the
    number of such ``orders`` and their ``lift`` over chance.  Rows without an id count nowhere."""
    known = lines.select("order_id", "item_id").where("order_id IS NOT NULL AND item_id IS NOT NULL")
    baskets = materialize(known.distinct(), "baskets")
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    total, expected = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.expr("n * (n - 1) div 2")), F.lit(0))).first()
    tasks = expected // pairs_per_task + 1
    # Each line carries how many orders hold its item, as there are fewer lines than pairs.
    alone = baskets.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    counted = join_dimension(baskets, alone, "item_id").repartition(tasks, "order_id")
    other = counted.select("order_id", F.col("item_id").alias("other_item_id"), F.col("n").alias("other_n"))
    pairs = counted.join(other, "order_id").where("item_id < other_item_id").repartition(tasks, "item_id", "other_item_id")
    together = pairs.groupBy("item_id", "other_item_id").agg(
        F.count(F.lit(1)).alias("orders"), F.first("n").alias("n"), F.first("other_n").alias("other_n")
    )
    lift = F.col("orders") * F.lit(float(total)) / (F.col("n") * F.col("other_n"))
    return together.select("item_id", "other_item_id", "orders", lift.alias("lift"))


def items_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that customers order together, over stored and delivered orders."""
    lines = read_state(spark, root, ["order_items"])["order_items"].select("order_id", "item_id")
    return pairs_in_orders(lines.unionAll(read_feed_values(spark, root).select("order_id", "item_id")))


ITEMS_ORDERED_TOGETHER_SQL = """WITH baskets AS (
  SELECT order_id, item_id FROM known_order_lines WHERE order_id IS NOT NULL AND item_id IS NOT NULL
  UNION
  SELECT order_id, item_id FROM delivery_feed WHERE order_id IS NOT NULL AND item_id IS NOT NULL
),
alone AS (SELECT item_id, count(*) AS n FROM baskets GROUP BY 1)
SELECT p.*, orders * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS orders
      FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.item_id < y.item_id GROUP BY 1, 2) p
JOIN alone a ON a.item_id = p.item_id JOIN alone b ON b.item_id = p.other_item_id"""
