"""A feed row's position, the rank of its drop file and its row in it, as one number.

Aggregates over numbers are hash aggregates, while structs and texts need a sort.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relform.schema import BATCH, ROW

ROW_BITS = 40
"""Bits of a position that hold the row in its file; the rest, 23 and a sign, hold the file's rank."""


def position() -> Column:
    """A feed row's rank of file and row in it as one number, in the same order."""
    return F.shiftleft(F.col(BATCH).cast("long"), ROW_BITS).bitwiseOR(F.col(ROW).cast("long"))


def position_parts(pos: Column) -> list[Column]:
    """The file's rank and the row in it of a :func:`position`."""
    return [
        F.shiftright(pos, ROW_BITS).cast("int").alias(BATCH),
        pos.bitwiseAND(F.lit((1 << ROW_BITS) - 1)).alias(ROW),
    ]
