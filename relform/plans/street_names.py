"""Rename streets in the address dictionary, for stored addresses and all later drop files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.constraints import ConstraintViolation
from relform.operators.keys import next_id
from relform.plans import loads
from relform.plans import tables as t
from relform.plans.jobs import model_store
from relform.plans.model import RENAMINGS, audit, with_renamed_addresses
from relform.plans.spelling_merge import pointed_at_kept
from relform.schema import ADDRESSES, TABLE_NAMES
from relform.sources.catalog import as_model, read_feed, state_paths
from relform.sources.snapshot import SnapshotStore
from relform.sources.work import materialize

REFERENCES = {"stores": "store_address_id", "orders": "address_id"}
"""Tables that refer to addresses, and their columns."""

RENAMED = "renamed_addresses"
"""The list of addresses a renaming changed, published with it."""


def rename_addresses(store: SnapshotStore, old: str, new: str, feed: DataFrame | None = None) -> DataFrame:
    """Replace ``old`` by ``new`` in every address of the latest snapshot and publish the result.

    Entries that become equal merge into the oldest, and stores and orders point at it.  The
    renaming is stored with the model, so every later refresh applies it to its feed.  Addresses
    of ``feed``, renamed too, are added to the dictionary.  All of it is published together, or
    nothing if a check fails; other tables are taken over as they are.

    Returns ``old_address``, ``new_address`` and ``address_id`` of each address that held ``old``.
    """
    if not old or old in new:
        raise ValueError("the old text must not be empty or part of the new one")
    base = store.latest()
    held = store.read(base)
    known = as_model(held["addresses"], "addresses")
    renamed = known.withColumn("new_address", F.replace("address", F.lit(old), F.lit(new)))
    first = renamed.where("new_address IS NOT NULL").groupBy("new_address").agg(F.min("address_id").alias("kept_id"))
    merged = materialize(
        renamed.join(first, "new_address").where("address_id <> kept_id").select(F.col("address_id").alias("merged_id"), "kept_id"), "merged"
    )
    kept = renamed.join(merged.select(F.col("merged_id").alias("address_id")), "address_id", "left_anti").select(
        "address_id", F.col("new_address").alias("address")
    )
    rule = store.spark.createDataFrame([(0, old, new)], "position int, old_text string, new_text string")
    rules = rule
    if RENAMINGS in held:
        following = held[RENAMINGS].agg(F.coalesce(F.max("position") + 1, F.lit(0))).first()[0]
        rules = held[RENAMINGS].unionByName(rule.withColumn("position", F.lit(following)))
        feed = feed if feed is None else with_renamed_addresses(feed, held[RENAMINGS])
    texts = known.select("address")
    if feed is not None:
        texts = texts.unionAll(feed.select("address_text")).unionAll(feed.select("store_address"))
        # Ids of merged entries are not given out again.
        last_id = next_id(known, "address_id")
        kept = t.addresses_table(with_renamed_addresses(feed, rule), kept, last_id=last_id)
    changed = texts.where(F.contains("address", F.lit(old))).distinct().select(
        F.col("address").alias("old_address"), F.replace("address", F.lit(old), F.lit(new)).alias("new_address")
    )

    def listed(written: dict[str, DataFrame]) -> DataFrame:
        entries = written["addresses"].select(F.col("address").alias("new_address"), "address_id")
        return changed.join(entries, "new_address", "left").select("old_address", "new_address", "address_id")

    def check(written: dict[str, DataFrame]) -> dict[str, int]:
        if not written["addresses"].where(F.contains("address", F.lit(old))).isEmpty():
            raise ConstraintViolation(f"addresses still hold {old!r} after the renaming")
        return audit({n: written[n] for n in ("addresses", *REFERENCES) if n in written}, {n: written[n] for n in TABLE_NAMES if n in written})

    pointed = {n: pointed_at_kept(as_model(held[n], n), column, merged) for n, column in REFERENCES.items() if n in held}
    others = {n: store.layout(base, n) for n in held if n not in ("addresses", *REFERENCES, RENAMINGS, RENAMED)}
    store.publish(
        {"addresses": kept.select(*ADDRESSES.columns), **pointed, **others, RENAMINGS: rules, RENAMED: listed},
        audit=check, depends={RENAMED: ("addresses",)},
    )
    return store.read(store.latest(), [RENAMED])[RENAMED]


def rename_streets(spark: SparkSession, root: str, old: str = " Lane,", new: str = " Street,") -> DataFrame:
    """Rename streets in the stored and the delivered addresses; one row for each that changed."""
    store = model_store(spark)
    store.adopt(state_paths(root, ("addresses", *REFERENCES)))
    return rename_addresses(store, old, new, read_feed(spark, root))


RENAMED_STREETS_SQL = f"""WITH delivery_feed AS (
  SELECT * REPLACE (replace(address_text, ' Lane,', ' Street,') AS address_text,
                    replace(store_address, ' Lane,', ' Street,') AS store_address) FROM main.delivery_feed
),
known_addresses AS (
  SELECT address_id, replace(address, ' Lane,', ' Street,') AS address FROM main.known_addresses
  QUALIFY address IS NULL OR address_id = min(address_id) OVER (PARTITION BY replace(address, ' Lane,', ' Street,'))
),
texts AS (
  SELECT address FROM main.known_addresses UNION SELECT address_text FROM main.delivery_feed UNION SELECT store_address FROM main.delivery_feed
)
SELECT t.address AS old_address, a.address AS new_address, a.address_id
FROM texts t LEFT JOIN ({loads.ADDRESSES_REFRESHED_SQL}) a ON a.address = replace(t.address, ' Lane,', ' Street,')
WHERE contains(t.address, ' Lane,')"""
"""The renamed addresses, as long as the known entry with the highest id is not merged away."""
