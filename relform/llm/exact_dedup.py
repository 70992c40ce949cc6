"""Find documents with equal texts by distributed most-significant-digit radix splitting.

All texts start in one group.  Each level splits every group by the next bytes of the
texts and by whether a text ends there.  A text alone in its group has no copy and is
done; a group whose texts have ended holds equal texts and is done; the others go to the
next level without the bytes already compared.  Texts are compared byte by byte, so no
digest and no collision is involved, and only texts that share everything so far are
looked at again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm.tables import carried, read, unpack
from relform.sources.work import materialize

FIRST_DIGIT = 64
"""Bytes compared at the first level; enough to tell most texts apart."""

DIGIT_GROWTH = 8
"""Each level compares so many times the bytes of the one before, so that a long text
takes few levels."""

WIDEST_DIGIT = 1 << 18
"""Most bytes compared at one level, which bounds the size of a grouping key."""

_KEY = ["group", "digit", "more"]


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str | Column] | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """One row per row of ``docs``: ``carry`` (default: all columns but the text), the text if
    ``keep_text``, and ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest id stays; ``keep_id`` is its id and exactly one
    row of each group has ``kept`` set, also when rows repeat an id.  A NULL text counts as
    empty, a NULL id as smaller than any other.  An input column named like a result column
    is replaced.  An empty table gives an empty result.
    """
    if carry is None:
        carry = [F.col(f"`{c}`") for c in docs.columns if c.lower() != text_column.lower()]
    whole = docs.select(
        carried(docs, carry).alias("doc"), F.col(id_column).cast("long").alias("id"),
        F.lit(0).cast("long").alias("group"), F.col(text_column).alias("text"),
    )
    first = _split_groups(whole, F.coalesce("text", F.lit("")).cast("binary"), FIRST_DIGIT, ["doc", "id", *["text"] * keep_text])
    first = materialize(first.withColumn("row", F.monotonically_increasing_id()), "radix-level")
    width, level, levels = FIRST_DIGIT, first.select("row", "id", "group", "rest"), []
    while True:
        levels.append(level.where("rest is null and group is not null").select("row", "id", "group", F.lit(len(levels)).alias("level")))
        level = level.where("rest is not null")
        if level.isEmpty():
            break
        width = min(width * DIGIT_GROWTH, WIDEST_DIGIT)
        level = materialize(_split_groups(level, F.col("rest"), width, ["row", "id"]), "radix-level")
    copies = _elect(reduce(DataFrame.unionAll, levels))
    # Texts that shared their first bytes look up what became of them; the others are alone.
    shared = first.where(F.col("group").isNotNull()).join(copies.hint("merge"), "row", "left")
    alone = first.where(F.col("group").isNull()).withColumns({
        c: F.lit(None).cast(copies.schema[c].dataType) for c in copies.columns if c != "row"
    })
    text = {text_column: F.col("text")} if keep_text else {}
    return unpack(alone.unionByName(shared), "doc", text | {
        "keep_id": F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep")),
        "group_size": F.coalesce("size", F.lit(1).cast("long")),
        "kept": F.coalesce("stays", F.lit(True)),
    })


def _split_groups(level: DataFrame, rest: Column, width: int, columns: list[str]) -> DataFrame:
    """``columns`` with each row's new ``group`` after splitting by the next ``width`` bytes.

    ``group`` becomes NULL for a text that is now alone; ``rest`` stays only where texts that
    are equal so far go on.  Group sizes are counted map-side first, and the written group
    table is joined back, so a group that holds a large share of all rows is split over tasks.
    The group table grows with the corpus, so it is never broadcast.
    """
    digits = level.withColumns({"digit": F.substring(rest, 1, width), "more": F.length(rest) > width})
    shared = digits.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = materialize(shared.select(*_KEY, F.monotonically_increasing_id().alias("next")), "radix-groups")
    split = digits.join(shared.hint("merge"), _KEY, "left")
    further = F.substr(rest, F.lit(width + 1), F.length(rest))
    return split.select(
        *columns, F.col("next").alias("group"), F.when(F.col("next").isNotNull() & F.col("more"), further).alias("rest")
    )


def _elect(members: DataFrame) -> DataFrame:
    """For each row of a group of equal texts: its group's ``size``, the id to ``keep`` and
    whether this row ``stays``."""
    group = ["level", "group"]
    members = materialize(members, "equal-texts")
    elected = members.groupBy(*group).agg(
        F.count(F.lit(1)).alias("size"), F.max("id").alias("keep"),
        F.max_by("row", F.coalesce("id", F.lit(-(1 << 63)))).alias("keep_row"),
    )
    found = members.join(materialize(elected, "elected").hint("merge"), group)
    return materialize(found.select("row", "size", "keep", (F.col("row") == F.col("keep_row")).alias("stays")), "copies")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and its text's SHA-256."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256")
    found = find_exact_duplicates(docs, carry=["doc_id", digest], keep_text=False)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
