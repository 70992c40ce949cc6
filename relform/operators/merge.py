"""Merges of new rows into keyed tables, expressed as aggregations, anti joins and unions.

Parquet tables have no ``MERGE`` or ``ON CONFLICT``; the same effects are:

* last wins per key: ``max_by`` of the payload by position, a partial aggregate
  that combines hot keys map-side instead of moving all their rows to one task;
* insert if absent: an anti join against the keys already present;
* strict upsert: the same, after asserting that no batch holds two different rows
  for one key;
* nullable keys: rows with a NULL key part never match anything and are appended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relform.functions.scalars import any_null, not_null_all
from relform.operators.position import position, position_parts
from relform.schema import BATCH, POS, ROW, SOURCE_FILE
from relform.sources.work import materialize


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Column | None = None,
    keep_first: bool = False,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per key with ``values`` from the row at the latest position.

    NULL values win like any other value.  With ``keep_first`` the key's earliest
    position is returned in the position columns, which is what surrogate keys are
    numbered by.  ``order`` is a number that replaces the position; rows of one key must
    differ in it.  ``extra`` maps names to further aggregate expressions.
    """
    pos = position() if order is None else order
    # One aggregate a value: buffers of fixed width let Spark aggregate by hash.
    aggs = {v: F.max_by(v, pos) for v in values} | (extra or {})
    if keep_first:
        aggs["_first"] = F.min(pos)
    out = df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
    first = position_parts(F.col("_first")) if keep_first else []
    return out.select(*keys, *values, *first, *(extra or {}))


def single_per_batch(df: DataFrame, keys: Sequence[str], values: Sequence[str], label: str) -> DataFrame:
    """One row per batch and key; two different ``values`` tuples for one key in one
    batch fail the job, as a set-based ``INSERT ... ON CONFLICT DO UPDATE`` does.

    NULLs compare equal.  The check is a filter over the per-batch aggregate, so it
    runs whenever the result is computed, including when only rows are counted.
    """
    t = F.struct(*[F.col(v) for v in values])
    named = SOURCE_FILE in df.columns
    extra = [F.min(SOURCE_FILE).alias("_file")] if named else []
    g = df.groupBy(BATCH, *keys).agg(F.min(t).alias("_lo"), F.max(t).alias("_hi"), *extra)
    where = F.col("_file") if named else F.concat(F.lit("number "), F.col(BATCH).cast("string"))
    message = F.concat(
        F.lit(f"{label} "),
        F.concat_ws(",", *_shown(keys)),
        F.lit(" has two different rows in file "),
        where,
    )
    checked = g.where(F.when(~F.col("_lo").eqNullSafe(F.col("_hi")), F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select(BATCH, *keys, *[F.col("_lo." + v).alias(v) for v in values])


def upsert_last_wins(
    target: DataFrame | None, src: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Row-by-row ``ON CONFLICT DO UPDATE`` semantics on positioned ``src`` rows: per
    key, the row at the latest position replaces the whole payload, NULLs included;
    target rows take part before every source row, so keys the source does not
    mention keep their row."""
    if target is not None:
        src = src.unionByName(_before_feed(target, [*keys, *values]))
    return latest_per_key(src, keys, values)


def latest_strict(src: DataFrame, keys: Sequence[str], values: Sequence[str], label: str) -> DataFrame:
    """One set-based ``INSERT ... ON CONFLICT DO UPDATE`` per batch: two different
    ``values`` tuples for one key in one batch fail the job; across batches the latest
    batch's tuple wins.

    One aggregation by key does both.  Of the tuples that lose, only the batch and a checksum
    of 128 bits travel, not the values.
    """
    batch = F.col(SOURCE_FILE) if SOURCE_FILE in src.columns else F.concat(F.lit("number "), F.col(BATCH).cast("string"))
    # Checksums skip NULLs, so which values are NULL is part of them.
    cells = [F.concat(*(F.col(v).isNull().cast("int").cast("string") for v in values)), *values]
    tuples = F.collect_set(F.struct(batch.alias("batch"), F.xxhash64(*cells).alias("a"), F.xxhash64(F.lit(1), *cells).alias("b")))
    latest = src.groupBy(*keys).agg(F.max_by(F.struct(*values), position()).alias("_last"), tuples.alias("_tuples"))
    batches = F.sort_array(F.col("_tuples")["batch"])
    twice = F.filter(batches, lambda name, i: (i > 0) & (name == F.get(batches, i - 1)))
    message = F.concat(F.lit(f"{label} "), F.concat_ws(",", *_shown(keys)), F.lit(" has two different rows in file "), F.get(twice, F.lit(0)))
    differ = F.size(F.array_distinct(batches)) < F.size(batches)
    checked = latest.where(F.when(differ, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select(*keys, *[F.col("_last")[v].alias(v) for v in values])


def _shown(keys: Sequence[str]) -> list[Column]:
    return [F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]


def upsert_rows(
    target: DataFrame | None, updates: DataFrame, keys: Sequence[str], cluster: str | None = None
) -> DataFrame:
    """Rows of ``updates`` replace target rows with the same key; other target rows stay.

    ``updates`` holds one row per key.  Target rows with a NULL key part never match
    and are kept.  With ``cluster``, one of the keys, each task of the result holds one range
    of that column; both sides are then shuffled once, whatever is done with the result.
    """
    if cluster is not None:
        both = updates.withColumn("_new", F.lit(True))
        if target is not None:
            both = target.withColumn("_new", F.lit(False)).unionByName(both)
        replaced = F.max("_new").over(Window.partitionBy(*keys))
        ranged = both.repartitionByRange(cluster).withColumn("_replaced", replaced)
        return ranged.where(F.col("_new") | ~F.col("_replaced") | any_null(list(keys))).drop("_new", "_replaced")
    if target is None:
        return updates
    # Both the anti join and the union read them, and would each compute them anew.
    updates = materialize(updates, "updates")
    kept = target.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def insert_if_absent(target: DataFrame | None, entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``entries`` whose key is not yet in ``target``.  Entries with a NULL key part
    never conflict and are always returned, like ``ON CONFLICT DO NOTHING`` on a
    unique key."""
    if target is None:
        return entries
    present = target.select(*keys).where(not_null_all(list(keys)))
    return entries.join(present, list(keys), "left_anti")


def split_on_null_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key is complete, and rows with a NULL in some key part."""
    return df.where(not_null_all(list(keys))), df.where(any_null(list(keys)))


def upsert_nullable_key(
    target: DataFrame | None,
    src: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    id_col: str,
    start: int,
    nulls_distinct: bool = True,
    materialize=None,
    number=None,
    cluster: str | None = None,
) -> DataFrame:
    """Upsert ``src`` rows (positioned) on a unique key whose parts may be NULL.

    With ``nulls_distinct`` (how a database unique key treats NULL) a source row with
    a NULL key part never matches and becomes a new row; complete keys merge with
    the target and with each other, the latest position giving ``values``.  Without
    it NULL parts compare equal: one row per key, and only the first target row of a
    key (lowest ``id_col``) takes part while any other stays as it is.  Target rows
    keep their ``id_col``; new rows get ids after ``start`` in order of their first
    position through ``number(frame, id_col, start)``.  With ``cluster``, one of the keys, rows
    are shuffled by ranges of that column, and each stored file of the merged rows holds one.
    """
    ranged = (lambda df: df) if cluster is None else (lambda df: df.repartitionByRange(cluster))
    keys, values = list(keys), list(values)
    cols = [id_col, *keys, *values]
    src = src.select(*POS, *keys, *values, F.lit(None).cast("long").alias(id_col))
    passthrough = None
    if nulls_distinct:
        merging, appended = split_on_null_key(src, keys)
        if target is not None:
            complete, passthrough = split_on_null_key(target, keys)
            merging = merging.unionByName(_before_feed(complete, [*keys, *values, id_col]))
    else:
        merging, appended = src, None
        if target is not None:
            # A window partition groups NULL key parts together, as this variant wants.
            first = Window.partitionBy(*keys).orderBy(id_col)
            ranked = materialize(target.withColumn("_is_first", F.row_number().over(first) == 1))
            passthrough = ranked.where(~F.col("_is_first")).select(*cols)
            merging = merging.unionByName(
                _before_feed(ranked.where(F.col("_is_first")), [*keys, *values, id_col])
            )
    merged = latest_per_key(ranged(merging), keys, values, keep_first=True, extra={id_col: F.max(id_col)})
    if appended is not None:
        merged = merged.unionByName(ranged(appended.select(merged.columns)))
    merged = materialize(merged)
    kept = merged.where(F.col(id_col).isNotNull()).select(*cols)
    new = number(merged.where(F.col(id_col).isNull()).drop(id_col), id_col, start).select(*cols)
    out = kept.unionByName(new)
    return out if passthrough is None else passthrough.select(*cols).unionByName(out)


def _before_feed(known: DataFrame, cols: list[str]) -> DataFrame:
    """Known rows positioned before every feed row."""
    return known.select(F.lit(-1).cast("int").alias(BATCH), F.lit(-1).cast("long").alias(ROW), *cols)
