"""Merge dictionary entries that differ only in case or white space.

The feed's addresses and categories are typed by hand, and the dictionaries keep every text as
it came.  Of the entries that read the same, the oldest is kept; stores, orders and items that
refer to the others are pointed at it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.constraints import ConstraintViolation
from relform.plans import loads
from relform.plans.jobs import model_store
from relform.plans.model import apply_feed, audit
from relform.schema import TABLES
from relform.sources.catalog import read_feed, state_paths
from relform.sources.snapshot import STEP
from relform.sources.work import materialize

# Each dictionary's id, text and the columns that refer to it.
DICTIONARIES = {
    "addresses": ("address_id", "address", {"stores": "store_address_id", "orders": "address_id"}),
    "categories": ("category_id", "category_name", {"items": "category_id"}),
}
TABLE_SET = ("addresses", "categories", "stores", "items", "orders")

_SPACE = r"\p{IsWhite_Space}+"


def reading(text: Column) -> Column:
    """The text in lower case, with one space for each run of white space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), _SPACE, " "))


def spelling_variants(dictionary: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``merged_id``, ``kept_id`` and both texts of every entry that reads like an older one.

    NULL texts are no variants of each other.
    """
    entries = dictionary.where(F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("merged_id"), F.col(text_column).alias("merged_text"), reading(F.col(text_column)).alias("reads")
    )
    first = F.min(F.struct("merged_id", "merged_text")).alias("first")
    groups = entries.groupBy("reads").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1")
    found = entries.join(groups, "reads").where(F.col("merged_id") != F.col("first.merged_id"))
    return found.select("merged_id", F.col("first.merged_id").alias("kept_id"), "merged_text", F.col("first.merged_text").alias("kept_text"))


def pointed_at_kept(table: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``table`` with each ``merged_id`` in ``column`` replaced by its ``kept_id``."""
    moves = merged.select(F.col("merged_id").alias(column), "kept_id")
    moved = table.join(moves, column, "left").withColumn(column, F.coalesce("kept_id", column))
    return moved.select(table.columns)


def merge_variants(tables: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The five tables without spelling variants, and the list of merged entries with
    ``moved_rows``, the rows that referred to each."""
    out, lists = dict(tables), []
    for name, (id_column, text_column, references) in DICTIONARIES.items():
        merged = materialize(spelling_variants(tables[name], id_column, text_column), "spelling-variants")
        out[name] = tables[name].join(merged.select(F.col("merged_id").alias(id_column)), id_column, "left_anti").select(tables[name].columns)
        held = None
        for child, column in references.items():
            out[child] = pointed_at_kept(tables[child], column, merged)
            ids = tables[child].select(F.col(column).alias("merged_id"))
            held = ids if held is None else held.unionAll(ids)
        counts = held.groupBy("merged_id").agg(F.count(F.lit(1)).alias("moved_rows"))
        lists.append(merged.join(counts, "merged_id", "left").select(
            F.lit(name).alias("dictionary"), "merged_id", "kept_id", "merged_text", "kept_text", F.coalesce("moved_rows", F.lit(0)).alias("moved_rows")
        ))
    return out, lists[0].unionAll(lists[1])


def _check(written: Mapping[str, DataFrame]) -> dict[str, int]:
    """Keys, references and that no dictionary holds two entries that read the same."""
    tables = {name: written[name] for name in TABLE_SET}
    counts = audit(tables)
    for name, (id_column, text_column, _) in DICTIONARIES.items():
        if not spelling_variants(tables[name], id_column, text_column).isEmpty():
            raise ConstraintViolation(f"{name} still holds spelling variants")
    return counts


def merge_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Refresh dictionaries, stores, items and orders, merge the dictionaries' spelling variants
    and publish all five tables together; one row for every entry merged away."""
    store = model_store(spark)
    store.adopt(state_paths(root, TABLE_SET))
    # Readers never see the state between the refresh and the merge.
    apply_feed(read_feed(spark, root), store, store.latest(), TABLE_SET, status=STEP)
    refreshed = store.read(store.latest_step(), TABLE_SET)
    tables, merged = merge_variants({n: df.select(TABLES[n].columns) for n, df in refreshed.items()})
    store.publish({**tables, "merged_entries": merged}, audit=_check)
    return store.read(store.latest(), ["merged_entries"])["merged_entries"]


_READS = r"""trim(regexp_replace(lower({0}), '[\s\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+', ' ', 'g'))"""


def _merged_sql(name: str, refreshed: str, references: str) -> str:
    id_column, text, _ = DICTIONARIES[name]
    return f"""SELECT '{name}' AS dictionary, id AS merged_id, kept_id, text AS merged_text, kept_text,
       (SELECT count(*) FROM ({references}) r WHERE r.id = v.id) AS moved_rows
FROM (SELECT {id_column} AS id, {text} AS text, min({id_column}) OVER w AS kept_id, first_value({text}) OVER w AS kept_text
      FROM ({refreshed}) WHERE {text} IS NOT NULL
      WINDOW w AS (PARTITION BY {_READS.format(text)} ORDER BY {id_column})) v
WHERE id <> kept_id"""


MERGED_VARIANTS_SQL = _merged_sql(
    "addresses", loads.ADDRESSES_REFRESHED_SQL,
    f"SELECT store_address_id AS id FROM ({loads.STORES_REFRESHED_SQL}) UNION ALL SELECT address_id FROM ({loads.ORDERS_REFRESHED_SQL})",
) + "\nUNION ALL\n" + _merged_sql("categories", loads.CATEGORIES_REFRESHED_SQL, f"SELECT category_id AS id FROM ({loads.ITEMS_REFRESHED_SQL})")
"""The merged entries, from the refreshed tables."""
