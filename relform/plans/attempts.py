"""Jobs on delivery attempts: how many each store has under way, and which are stale."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.operators.merge import upsert_rows
from relform.plans import loads
from relform.plans import tables as t
from relform.plans.jobs import model_store
from relform.plans.model import audit
from relform.schema import DELIVERIES, SOURCE_FILE
from relform.sources.catalog import read_feed, read_feed_values, read_state
from relform.sources.work import materialize

_HOUR = 3_600_000_000
"""Microseconds of an hour."""


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def hourly_load(deliveries: DataFrame) -> DataFrame:
    """Per ``store_id`` and clock hour: deliveries under way, couriers, the most at one moment
    and the minutes spent.

    A delivery lasts from ``started_at`` up to its ``finished_at``, else ``cancelled_at``; those
    without a duration are left out.  It becomes one start and one end in every hour it
    touches, and a running sum over these gives the peak, so no two deliveries are compared.
    """
    micros = lambda at: F.timestamp_diff("MICROSECOND", _epoch(), at)
    spans = deliveries.select(
        "store_id", "driver_id", micros(F.col("started_at")).alias("begin"),
        micros(F.coalesce("finished_at", "cancelled_at")).alias("end"),
    ).where("begin < end")
    # Whole hours since the epoch, rounded down for earlier times too.
    hour_of = lambda at: f"({at} - pmod({at}, {_HOUR})) div {_HOUR}"
    hourly = spans.withColumn("n", F.explode(F.expr(f"sequence({hour_of('begin')}, {hour_of('end - 1')})")))
    hourly = hourly.withColumn("begin", F.greatest("begin", F.col("n") * _HOUR)).withColumn("end", F.least("end", (F.col("n") + 1) * _HOUR))
    moments = hourly.select("store_id", "n", F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("step"), "driver_id", (F.col("end") - F.col("begin")).alias("spent")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"), F.lit(None).cast("long").alias("driver_id"), F.lit(0).cast("long").alias("spent")),
    )))
    # Equal moments count together: one delivery's end does not overlap another's start.
    so_far = Window.partitionBy("store_id", "n").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = moments.withColumn("under_way", F.sum("step").over(so_far))
    return running.groupBy("store_id", "n").agg(
        F.count_if(F.col("step") == 1).alias("deliveries"),
        F.count_distinct("driver_id").alias("couriers"),
        F.max("under_way").alias("peak"),
        (F.sum("spent") / F.lit(60_000_000)).alias("courier_minutes"),
    ).select("store_id", F.timestamp_add("HOUR", F.col("n"), _epoch()).alias("hour"), "deliveries", "couriers", "peak", "courier_minutes")


def store_courier_load(spark: SparkSession, root: str) -> DataFrame:
    """How many deliveries each store has under way in every hour, once the feed is applied.

    Re-sent attempts count once.  Deliveries of unknown orders form a store of their own (NULL).
    """
    state = read_state(spark, root, ["orders", "deliveries"])
    feed = read_feed(spark, root)
    of_store = upsert_rows(state["orders"].select("order_id", "store_id"), t.order_headers(feed).select("order_id", "store_id"), ["order_id"])
    deliveries = t.deliveries_table(feed, state["deliveries"], nulls_distinct=False)
    return hourly_load(deliveries.join(of_store, "order_id", "left"))


ATTEMPT = ["order_id", "driver_id", "started_at", "finished_at", "cancelled_at"]


def _join_attempts(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join rows of equal attempts, NULLs included, keeping the left side's attempt columns."""
    other = right.withColumnsRenamed({c: f"_{c}" for c in ATTEMPT})
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ATTEMPT))
    return left.join(other, same, how).drop(*(f"_{c}" for c in ATTEMPT))


def stale_deliveries(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """``delivery_id``, ``order_id`` and ``reason`` of the attempts without a driver or start
    that can go.

    'replaced': the order's latest drop file no longer has the attempt.  'repeated': an equal
    attempt with a lower id stays.  NULLs compare equal.
    """
    delivered = feed.select(SOURCE_FILE, *(F.col(c).alias(n) for c, n in t.ATTEMPT_COLUMNS.items() if n in ATTEMPT))
    seen = delivered.groupBy(*ATTEMPT).agg(F.max(SOURCE_FILE).alias("last_seen"))
    latest = delivered.groupBy("order_id").agg(F.max(SOURCE_FILE).alias("latest"))
    incomplete = deliveries.where("driver_id IS NULL OR started_at IS NULL")
    kinds = incomplete.groupBy(*ATTEMPT).agg(F.min("delivery_id").alias("first_id")).join(latest, "order_id", "left")
    replaced = F.col("latest").isNotNull() & ~F.col("last_seen").eqNullSafe(F.col("latest"))
    judged = _join_attempts(kinds, seen, "left").select(*ATTEMPT, "first_id", replaced.alias("replaced"))
    reason = F.when(F.col("replaced"), "replaced").when(F.col("delivery_id") > F.col("first_id"), "repeated")
    found = _join_attempts(incomplete, judged, "inner")
    return found.select("delivery_id", "order_id", reason.alias("reason")).where("reason IS NOT NULL")


def purge_stale_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the deliveries, publish them again without stale attempts, and return those.

    All other rows keep their ids.  The list is published with the table.
    """
    current = loads.refresh_deliveries(spark, root)
    stale = materialize(stale_deliveries(current, read_feed_values(spark, root)), "stale-deliveries")
    kept = current.join(stale.select("delivery_id"), "delivery_id", "left_anti").select(*DELIVERIES.columns)
    store = model_store(spark)
    store.publish({"deliveries": kept, "stale_deliveries": stale}, audit=lambda written: audit({"deliveries": written["deliveries"]}))
    return store.read(store.latest(), ["stale_deliveries"])["stale_deliveries"]


STORE_COURIER_LOAD_SQL = f"""WITH spans AS (
  SELECT o.store_id, d.driver_id, d.started_at AS b, coalesce(d.finished_at, d.cancelled_at) AS e
  FROM ({loads.DELIVERIES_NULLS_EQUAL_REFRESHED_SQL}) d LEFT JOIN ({loads.ORDERS_REFRESHED_SQL}) o USING (order_id)
  WHERE d.started_at < coalesce(d.finished_at, d.cancelled_at)
),
hourly AS (
  SELECT store_id, driver_id, hour, greatest(b, hour) AS b, least(e, hour + INTERVAL 1 HOUR) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', b), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM spans)
),
busy AS (
  SELECT x.store_id, x.hour, x.b, count(*) AS n
  FROM (SELECT DISTINCT store_id, hour, b FROM hourly) x
  JOIN hourly y ON x.store_id IS NOT DISTINCT FROM y.store_id AND x.hour = y.hour AND y.b <= x.b AND x.b < y.e
  GROUP BY 1, 2, 3
)
SELECT h.*, peak, minutes FROM (
  SELECT store_id, hour, count(*) AS deliveries, count(DISTINCT driver_id) AS couriers FROM hourly GROUP BY 1, 2
) h
JOIN (SELECT store_id, hour, max(n) AS peak FROM busy GROUP BY 1, 2) p
  ON h.store_id IS NOT DISTINCT FROM p.store_id AND h.hour = p.hour
JOIN (SELECT store_id, hour, sum(epoch_us(e) - epoch_us(b)) / 60000000 AS minutes FROM hourly GROUP BY 1, 2) m
  ON h.store_id IS NOT DISTINCT FROM m.store_id AND h.hour = m.hour"""

STALE_DELIVERIES_SQL = f"""WITH current AS ({loads.DELIVERIES_REFRESHED_SQL}),
latest AS (SELECT * FROM delivery_feed QUALIFY source_file = max(source_file) OVER (PARTITION BY order_id)),
judged AS (
  SELECT c.*, c.order_id IN (SELECT order_id FROM latest) AND NOT EXISTS (
    FROM latest f WHERE f.order_id = c.order_id AND f.driver_id IS NOT DISTINCT FROM c.driver_id
      AND f.delivery_started_at IS NOT DISTINCT FROM c.started_at AND f.delivered_at IS NOT DISTINCT FROM c.finished_at
      AND f.canceled_at IS NOT DISTINCT FROM c.cancelled_at) AS replaced
  FROM current c WHERE driver_id IS NULL OR started_at IS NULL
)
SELECT delivery_id, order_id, CASE WHEN replaced THEN 'replaced' ELSE 'repeated' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, driver_id, started_at, finished_at, cancelled_at ORDER BY delivery_id) AS n FROM judged)
WHERE replaced OR n > 1"""
