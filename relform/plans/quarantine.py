"""First load of a feed with bad rows: the rows that would stop the load are set aside,
with a reason, and all others are loaded.

Some rows are bad by themselves or contradict others of their file.  Setting rows aside can
take the last address of an order or store, or the last category of an item, from the rows
that refer to it; these would then have no parent.  So rows without a parent are set aside
in turn until every remaining row has all its parents.  Each round adds up, per id, the rows
that can create its parent (hot ids are combined map-side) and looks at ids only, never at
the wide rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.functions.scalars import nan_to_null
from relform.plans.feed_views import row_problems
from relform.plans.jobs import model_store
from relform.plans.model import normalize
from relform.plans.reports import within_file_conflicts
from relform.schema import FILE_ROW, SOURCE_FILE, TABLE_NAMES
from relform.sources.catalog import FEED_TABLE, table_path
from relform.sources.feed import read_feed_table, typed_feed
from relform.sources.work import materialize

# What a row refers to: the id, the kind of parent, the column that lets a row create one, and
# the reason given when no row does.
_REFERENCES = (
    ("order_id", "order", "address_text", "order_without_address"),
    ("store_id", "store", "store_address", "store_without_address"),
    ("item_id", "item", "item_category", "item_without_category"),
    ("item_replaced_id", "item", None, "replacement_without_category"),
)


def _judged_alone(ids: DataFrame, raw: DataFrame) -> DataFrame:
    """``ids`` with the ``reason`` to set a row aside on its own or for its file, or NULL."""
    conflicts = materialize(within_file_conflicts(raw).select("entity", SOURCE_FILE, "entity_id"), "conflicts")
    reasons = [F.col("problem")]
    for entity in ("store", "item", "order"):
        listed = conflicts.where(F.col("entity") == entity)
        listed = listed.select(SOURCE_FILE, F.col("entity_id").alias(f"{entity}_id"), F.lit(f"{entity}_conflict").alias(f"_{entity}"))
        ids = ids.join(listed, [SOURCE_FILE, f"{entity}_id"], "left")
        reasons.append(F.col(f"_{entity}"))
    return ids.withColumn("reason", F.coalesce(*reasons)).drop("problem", "_store", "_item", "_order")


def rows_to_set_aside(raw: DataFrame) -> DataFrame:
    """``source_file``, ``file_row`` and ``reason`` of the raw feed rows that would stop a load."""
    replaced = nan_to_null(F.col("item_replaced_id").cast("double"))
    ids = raw.select(
        SOURCE_FILE, FILE_ROW, "order_id", "store_id", "item_id", replaced.alias("item_replaced_id"),
        *(F.col(c).isNotNull().alias(c) for c in ("address_text", "store_address", "item_category")),
        F.get(row_problems(), F.lit(0)).alias("problem"),
    )
    rows = materialize(_judged_alone(ids, raw), "feed-ids")
    aside = [rows.where("reason is not null").select(SOURCE_FILE, FILE_ROW, "reason")]
    rows = rows.where("reason is null").drop("reason")
    while True:
        refers = F.array(*(
            F.struct(F.lit(kind).alias("kind"), F.col(column).cast("long").alias("id"), (F.col(creates) if creates else F.lit(False)).alias("creates"))
            for column, kind, creates, _ in _REFERENCES
        ))
        parents = rows.select(F.inline(refers)).where("id is not null").groupBy("kind", "id")
        missing = materialize(parents.agg(F.max("creates").alias("created")).where("not created").select("kind", "id"), "missing-parents")
        if missing.isEmpty():
            break
        reasons = []
        for column, kind, _, reason in _REFERENCES:
            lost = missing.where(F.col("kind") == kind).select(F.col("id").alias("_id"), F.lit(reason).alias(f"_{column}"))
            rows = rows.join(lost, F.col(column).cast("long") == F.col("_id"), "left").drop("_id")
            reasons.append(F.col(f"_{column}"))
        rows = materialize(rows.withColumn("reason", F.coalesce(*reasons)).drop(*(f"_{r[0]}" for r in _REFERENCES)), "feed-ids")
        aside.append(rows.where("reason is not null").select(SOURCE_FILE, FILE_ROW, "reason"))
        rows = rows.where("reason is null").drop("reason")
    found = aside[0]
    for more in aside[1:]:
        found = found.unionAll(more)
    return found


def first_load_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load the nine tables from the rows that can be loaded; row counts of the tables and of
    ``quarantine``, the table of rows set aside with their reasons, published together."""
    raw = read_feed_table(spark, table_path(root, FEED_TABLE))
    aside = materialize(rows_to_set_aside(raw), "set-aside")
    clean, quarantine = raw, raw.limit(0).withColumn("reason", F.lit(None).cast("string"))
    if not aside.isEmpty():
        # A row that is repeated whole is set aside with its copies.
        reasons = aside.groupBy(SOURCE_FILE, FILE_ROW).agg(F.min("reason").alias("reason"))
        marked = materialize(
            raw.alias("r").join(reasons.alias("a"), F.col(f"r.{SOURCE_FILE}").eqNullSafe(F.col(f"a.{SOURCE_FILE}"))
                                & F.col(f"r.{FILE_ROW}").eqNullSafe(F.col(f"a.{FILE_ROW}")), "left").select("r.*", "a.reason"),
            "marked-feed",
        )
        clean, quarantine = marked.where("reason is null").drop("reason"), marked.where("reason is not null")
    counts = normalize(typed_feed(clean), model_store(spark), extra={"quarantine": quarantine})
    names = [*TABLE_NAMES, "quarantine"]
    return spark.createDataFrame([(n, int(counts[n])) for n in names], "table_name string, row_count bigint")
