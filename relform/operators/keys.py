"""Dense, stable surrogate keys in order of first arrival.

A database sequence hands out ids one row at a time.  The distributed equivalent
numbers rows by a global order without moving them to one task: rows are
range-partitioned by position and stored with their place in their partition, and the
sizes of the partitions before it give each partition's first id.  The ids equal a
global ``row_number()`` over the same order, at any number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relform.schema import BATCH, POS, ROW
from relform.sources.work import materialize

_PLACE = (1 << 33) - 1
"""The bits of ``monotonically_increasing_id`` that count the rows of a partition."""


def dense_ids(df: DataFrame, order: Sequence[str], id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1, 2, 3, ... in ascending ``order``.

    ``order`` lists position columns, coarsest first; positions must be unique.  The rows
    are stored once; only one count per shuffle partition reaches the driver, however
    many rows there are.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(_PLACE))
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(ranges.withColumn("_part", F.spark_partition_id()).withColumn("_place", place), "numbered")
    size = {r["_part"]: r["count"] for r in stored.groupBy("_part").count().collect()}
    before = accumulate((size.get(part, 0) for part in range(max(size, default=0))), initial=start)
    first = F.split(F.lit(",".join(map(str, before))), ",").cast("array<bigint>")
    return stored.withColumn(id_col, F.get(first, F.col("_part")) + F.col("_place") + 1).drop("_part", "_place")


_MARK_BITS = 15
"""One of Spark's bitmaps marks up to two to this power rows."""


def arrival_ids(stored: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """:func:`dense_ids` in the order of feed positions, without moving the rows.

    The rows of ``stored``, a stored table, are marked in bitmaps with one bit for each row of
    their drop files.  A row's id is the number of marks up to its own, so only the bitmaps
    travel, and one count per drop file reaches the driver.
    """
    bucket = F.shiftright(ROW, _MARK_BITS).alias("_bucket")
    bit = F.col(ROW).bitwiseAND(F.lit((1 << _MARK_BITS) - 1)).cast("int").alias("_bit")
    marked = stored.select(BATCH, bucket, bit).groupBy(BATCH, "_bucket").agg(
        F.bitmap_construct_agg("_bit").alias("_marks"), F.max("_bit").alias("_last"), F.count(F.lit(1)).alias("_rows")
    )
    marks = materialize(marked.select(BATCH, "_bucket", "_rows", F.expr("substring(_marks, 1, _last div 8 + 1)").alias("_marks")), "marks")
    files = marks.groupBy(BATCH).agg(F.sum("_rows").alias("rows"), F.sum(F.bitmap_count("_marks")).alias("marks")).collect()
    if any(f["rows"] != f["marks"] for f in files):
        # Rows that share a position share a mark, but each needs an id of its own.
        return dense_ids(stored, POS, id_col, start)
    size = {f[BATCH]: f["rows"] for f in files}
    before = accumulate((size.get(batch, 0) for batch in range(max(size, default=0))), initial=start)
    first = F.split(F.lit(",".join(map(str, before))), ",").cast("array<bigint>")
    earlier = Window.partitionBy(BATCH).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counted = marks.select(BATCH, "_bucket", "_marks", (F.get(first, F.col(BATCH)) + F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).alias("_before"))
    whole_bytes = F.expr("bitmap_count(substring(_marks, 1, _bit div 8))")
    last_byte = F.expr("bit_count(cast(conv(hex(substring(_marks, _bit div 8 + 1, 1)), 16, 10) AS int) & (shiftleft(2, _bit % 8) - 1))")
    rows = stored.select("*", bucket, bit).join(F.broadcast(counted), [BATCH, "_bucket"])
    return rows.select(*stored.columns, (F.col("_before") + whole_bytes + last_byte).alias(id_col))


def next_id(existing: DataFrame | None, id_col: str) -> int:
    """The largest id in use, or 0 for an empty or absent table."""
    if existing is None:
        return 0
    value = existing.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
