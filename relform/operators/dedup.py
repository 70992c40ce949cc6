"""Order-aware deduplication.

A feed row's position is ``(src_batch, src_row)``: the rank of its drop file by name
and its row inside the file.  Which duplicate survives is decided by position, so the
operators here keep positions instead of relying on ``dropDuplicates``, whose choice
of row after a shuffle is arbitrary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relform.operators.position import position, position_parts
from relform.schema import BATCH, ROW


def distinct_per_batch(df: DataFrame, cols: Sequence[str], batch: str = BATCH, row: str = ROW) -> DataFrame:
    """Keep one row per distinct tuple of ``cols`` within each batch, at its first row.

    NULLs compare equal, as in ``GROUP BY``.  The result has ``batch``, ``cols`` and
    ``row`` (the first row of the tuple in that batch).  Spark plans a partial
    aggregate before the shuffle, so repeated tuples are combined map-side.
    """
    return df.groupBy(batch, *cols).agg(F.min(row).alias(row))


COLUMN_BITS = 38
"""Rows of a drop file are numbered below two to this power, so two more bits can tell columns apart."""


def union_columns(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Stack up to four columns into one column ``name`` in a single scan.

    In ``src_row``, the values of each column follow all those of the column before it in the
    same drop file.
    """
    cells = df.select(BATCH, ROW, F.posexplode(F.array(*[F.col(c) for c in cols])).alias("_index", name))
    return cells.select(BATCH, (F.shiftleft(F.col("_index").cast("long"), COLUMN_BITS) + F.col(ROW)).alias(ROW), name)


def first_arrivals(df: DataFrame, value: str) -> DataFrame:
    """One row per distinct non-NULL ``value`` at its earliest position, plus one row per
    batch holding a NULL ``value``, at that batch's first NULL.

    NULL is not a value to a unique key, so each batch's NULL arrives anew.  One
    aggregation with a map-side partial step computes both kinds of rows.
    """
    null_batch = F.when(F.col(value).isNull(), F.col(BATCH)).alias("_null_batch")
    first = df.groupBy(F.col(value), null_batch).agg(F.min(position()).alias("_first"))
    return first.select(value, *position_parts(F.col("_first")))
