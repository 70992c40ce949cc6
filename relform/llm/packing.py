"""Pack pieces of token sequences into as few fixed-size training sequences as possible.

Only the number of pieces of each length matters for the plan, so the plan is made from a
table of at most ``capacity`` counts, however large the corpus is.  For each length, longest
first, an index of the sums of one, two and three available lengths is asked for exactly the
gap that the piece leaves; a combination found is used as often as the counts allow, which
uses up one of its lengths.  Pieces without an exact complement are packed by best fit.  The
pieces are then matched with the plan by their rank among the pieces of their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.llm.tables import python_workers_find_package, read
from relform.llm.tokens import token_pieces
from relform.sources.work import materialize

SEQUENCE_TOKENS = 1024

Layout = tuple[tuple[int, ...], int]
"""Lengths that share a sequence, and how many sequences are filled that way."""


class ComplementIndex:
    """Finds one, two or three available lengths with a given sum."""

    def __init__(self, left: np.ndarray):
        self.left = left
        self.pairs: dict[int, tuple[int, int]] = {}

    def _available(self, lengths: tuple[int, ...]) -> bool:
        return all(self.left[v] >= n for v, n in Counter(lengths).items())

    def pair(self, total: int) -> tuple[int, int] | None:
        found = self.pairs.get(total)
        if found is None or not self._available(found):
            small = np.arange(1, total // 2 + 1)
            fits = small[(self.left[small] > (small * 2 == total)) & (self.left[total - small] > 0)]
            # The longest lengths are the hardest to place later, so the least balanced pair goes first.
            found = (int(fits[0]), total - int(fits[0])) if len(fits) else None
            self.pairs[total] = found
        return found

    def fill(self, gap: int) -> tuple[int, ...] | None:
        if self.left[gap] > 0:
            return (gap,)
        if two := self.pair(gap):
            return two
        for one in (np.flatnonzero(self.left[1 : gap - 1] > 0) + 1).tolist():
            self.left[one] -= 1
            two = self.pair(gap - one)
            self.left[one] += 1
            if two:
                return (one, *two)
        return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Layout]:
    """Layouts that use every piece of ``counts`` (length to number) exactly once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    layouts: list[Layout] = []
    if left[capacity]:
        layouts.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    index = ComplementIndex(left)
    for longest in range(capacity - 1, 0, -1):
        while left[longest]:
            left[longest] -= 1
            rest = index.fill(capacity - longest)
            left[longest] += 1
            if rest is None:
                break
            lengths = (longest, *rest)
            times = min(int(left[v]) // n for v, n in Counter(lengths).items())
            layouts.append((lengths, times))
            for v in lengths:
                left[v] -= times
    return layouts + best_fit({v: int(left[v]) for v in np.flatnonzero(left).tolist()}, capacity)


def best_fit(counts: dict[int, int], capacity: int) -> list[Layout]:
    """Best-fit decreasing; sequences that are filled alike are handled together."""
    open_by_gap: dict[int, list[Layout]] = {}

    def put(lengths: tuple[int, ...], times: int) -> None:
        if times:
            open_by_gap.setdefault(capacity - sum(lengths), []).append((lengths, times))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            gap = min((g for g, alike in open_by_gap.items() if alike and g >= length), default=None)
            if gap is None:
                each = capacity // length
                put((length,) * each, n // each)
                put((length,) * (n % each), min(1, n % each))
                break
            lengths, times = open_by_gap[gap].pop()
            each = gap // length
            used = min(times, n // each) or 1
            more = min(each, n)
            put(lengths, times - used)
            put(lengths + (length,) * more, used)
            n -= used * more
    return [layout for alike in open_by_gap.values() for layout in alike]


def _slots(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """For each length, which of its pieces (``low`` to ``high`` by rank) go to which sequences
    and where in them.  Its size depends on the number of lengths, not of pieces."""
    rows, used, sequence = [], Counter(), 0
    for lengths, times in layouts:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], used[length] + times - 1, sequence - used[length], offset))
            used[length] += times
            offset += length
        sequence += times
    return spark.createDataFrame(rows, "slot_length long, low long, high long, shift long, offset long")


def _nth_of_its_length(capacity: int):
    """Numbers the rows of each length within a partition, from 0."""

    @F.arrow_udf("long")
    def number(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.to_numpy(zero_copy_only=False)
            order = np.argsort(lengths, kind="stable")
            values, starts, n = np.unique(lengths[order], return_index=True, return_counts=True)
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - np.repeat(starts - seen[values], n)
            seen[values] += n
            yield pa.array(nth)

    return number


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence each piece is in and its
    place there, without gaps.

    ``pieces.length`` must be from 1 to ``capacity``.  Ties and repeated rows are pieces like
    any others; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    python_workers_find_package(spark)
    columns = pieces.columns
    numbered = materialize(pieces.select(
        F.struct("*").alias("row"), "length", F.spark_partition_id().alias("part"),
        _nth_of_its_length(capacity)(F.col("length")).alias("nth"),
    ), "pieces")
    per_part = materialize(numbered.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "piece-ranks")
    ranked = numbered.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    slots = F.broadcast(_slots(spark, plan_sequences(counts, capacity)))
    placed = ranked.join(slots, (F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("low"), F.col("high")))
    return placed.select(
        *(F.col("row")[c].alias(c) for c in columns), (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack_pieces(pieces)
