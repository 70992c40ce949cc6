"""Daily reports from the stored model: what each store sold, how each courier delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.joins import join_dimension
from relform.sources.catalog import read_state

_SUM = "decimal(38,6)"


def _sum_or_zero(value: F.Column, kind: str) -> F.Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(kind)


def store_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each store's orders, cancellations, customers and sales per day of order.

    Sales leave out cancelled orders and cancelled quantities.  Lines are summed per
    order before they meet the orders, so each order and its discount count once.
    """
    state = read_state(spark, root, ["orders", "order_items", "stores", "addresses"])
    sold = F.col("item_quantity").cast("long") - F.coalesce("item_canceled_quantity", F.lit(0))
    per_order = state["order_items"].groupBy("order_id").agg(
        F.sum(sold).alias("units"), F.sum(sold.cast("decimal(12,0)") * F.col("item_price")).alias("value")
    )
    live = F.col("order_cancellation_reason").isNull()
    days = (
        state["orders"]
        .join(per_order, "order_id", "left")
        .groupBy("store_id", F.to_date("created_at").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("order_cancellation_reason").alias("cancelled_orders"),
            F.count_distinct("user_id").alias("customers"),
            _sum_or_zero(F.when(live, F.col("units")), "long").alias("sold_units"),
            _sum_or_zero(F.when(live, F.col("value")), _SUM).alias("sold_value"),
            _sum_or_zero(F.when(live, F.col("order_discount")), _SUM).alias("order_discounts"),
        )
    )
    texts = state["addresses"].select(F.col("address_id").alias("store_address_id"), F.col("address").alias("store_address"))
    stores = join_dimension(state["stores"], texts, "store_address_id", "left").select("store_id", "store_address")
    return join_dimension(days, stores, "store_id", "left").select(
        "store_id", "order_date", "store_address", "orders", "cancelled_orders", "customers",
        "sold_units", "sold_value", "order_discounts",
    )


def driver_daily_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Each courier's attempts, outcomes and delivery times per day of start; attempts
    without a courier or a start form groups of their own."""
    deliveries = read_state(spark, root, ["deliveries"])["deliveries"]
    minutes = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / F.lit(60_000_000)
    return deliveries.groupBy("driver_id", F.to_date("started_at").alias("start_date")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("order_id").alias("orders"),
        F.count("finished_at").alias("finished"),
        F.count("cancelled_at").alias("cancelled"),
        F.avg(minutes).alias("mean_minutes"),
        F.max(minutes).alias("longest_minutes"),
    )


STORE_DAILY_SALES_SQL = """WITH sold AS (
  SELECT o.order_id, sum(item_quantity - coalesce(item_canceled_quantity, 0)) AS units,
         sum((item_quantity - coalesce(item_canceled_quantity, 0)) * item_price) AS worth
  FROM known_orders o JOIN known_order_lines l USING (order_id)
  WHERE o.order_cancellation_reason IS NULL GROUP BY o.order_id
),
days AS (
  SELECT o.store_id, CAST(o.created_at AS DATE) AS order_date, count(*) AS orders,
         count(order_cancellation_reason) AS cancelled_orders, count(DISTINCT user_id) AS customers,
         coalesce(sum(units), 0) AS sold_units, CAST(coalesce(sum(worth), 0) AS DECIMAL(38,6)) AS sold_value,
         CAST(coalesce(sum(order_discount) FILTER (WHERE order_cancellation_reason IS NULL), 0) AS DECIMAL(38,6))
           AS order_discounts
  FROM known_orders o LEFT JOIN sold USING (order_id) GROUP BY 1, 2
)
SELECT d.store_id, order_date, a.address AS store_address, orders, cancelled_orders, customers,
       sold_units, sold_value, order_discounts
FROM days d LEFT JOIN known_stores s USING (store_id) LEFT JOIN known_addresses a ON a.address_id = s.store_address_id"""

DRIVER_DAILY_DELIVERIES_SQL = """SELECT driver_id, CAST(started_at AS DATE) AS start_date, count(*) AS attempts,
       count(DISTINCT order_id) AS orders, count(finished_at) AS finished, count(cancelled_at) AS cancelled,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 60000000) AS mean_minutes,
       max((epoch_us(finished_at) - epoch_us(started_at)) / 60000000) AS longest_minutes
FROM known_deliveries GROUP BY 1, 2"""
