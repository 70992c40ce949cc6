"""Mix the sources of a corpus so that each supplies a wanted share of its words.

A source that should supply more words than it has is read several times: whole epochs of all
its documents first, then a part of another.  Which documents are in that part is decided by
weighted sampling without replacement (Efraimidis and Spirakis): a document draws a random key
that is the larger the better the document, and the documents with the largest keys are taken
until the source's budget of words is used up.

No source is ever sorted as a whole.  The place where a budget ends is narrowed down: words are
added up in slices of the keys' range, then in slices of the slice in which the budget ends,
and so on.  Only the few documents left at the end are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.llm.tables import carried, read, unpack
from relform.operators.keys import dense_ids
from relform.sources.work import materialize

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_EPOCHS = 2

SEED = 20_240_229
"""Another seed draws other documents."""

GOOD, BAD = 4.0, 0.25
"""How likely documents labelled good and bad are drawn, compared with unlabelled ones."""

_SLICES = 256
_NARROWINGS = 3
"""A source's documents are told apart by 256**3 slices before the rest is sorted."""

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_epochs: float = MOST_EPOCHS
) -> DataFrame:
    """Add ``target``, the words each row of ``sources`` (``source``, ``source_size``) should supply.

    The targets add up to ``share`` times all words, but no more than ``most_epochs`` times.
    ``weights`` are handed out in turn to the sources by name, NULL last.  A target stops at
    ``most_epochs`` times the source's size; what is over goes to the other sources by weight.
    """
    named = sources.select("source", "source_size", F.col("source").isNull().alias("unnamed"))
    numbered = dense_ids(named, ["unnamed", "source"], "nth", start=-1)
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.col("nth") % len(weights)).cast("int"))
    rows = materialize(numbered.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * F.lit(float(most_epochs))).alias("most")), "source-weights")
    total = (rows.agg(F.sum("source_size")).first()[0] or 0) * min(share, most_epochs)
    level, full = 0.0, -1
    while True:
        # Sources that stay below their limit share what the full ones leave.
        above = F.col("weight") * level >= F.col("most")
        n, used, open_weight = rows.agg(
            F.count_if(above), F.coalesce(F.sum(F.when(above, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)),
        ).first()
        if n == full or not open_weight:
            break
        full, level = n, (total - used) / open_weight
    return rows.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _narrowed(docs: DataFrame, budgets: DataFrame, level: int) -> DataFrame:
    """Budgets with the slice of this level in which they end.

    ``docs`` are the documents in the slices that ``budgets`` name so far.
    """
    digit = F.expr(f"cast(floor(place * pow({_SLICES}D, {level + 1})) % {_SLICES} as int)")
    sums = docs.withColumn("digit", digit).groupBy("group", "digit").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("group").orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    # The last slice that begins within the budget.
    ends = sums.join(budgets, "group").where(F.col("before") <= F.col("budget"))
    last = ends.groupBy("group").agg(F.max(F.struct("digit", "before")).alias("last"), F.first("budget").alias("budget"), F.first("slice").alias("slice"))
    return last.select(
        "group", (F.col("slice") * _SLICES + F.col("last.digit")).alias("slice"), (F.col("budget") - F.col("last.before")).alias("budget")
    )


def mix_sources(
    docs: DataFrame, quality: DataFrame | None = None, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
    most_epochs: int = MOST_EPOCHS, seed: int = SEED, id_column: str = "doc_id", text_column: str = "text",
    source_column: str = "source", carry: Sequence[str | Column] | None = None,
) -> DataFrame:
    """The columns of ``docs`` (or ``carry``) and ``size`` (words of the text), ``source_size``,
    ``target`` (words its source should supply) and ``taken`` (words the mix takes of it).

    ``taken`` is the size times the source's whole epochs, plus the size once more if the document
    is drawn for the last part of an epoch.  Of the one document in which the budget ends, only the
    words up to there are taken again, so every source meets its target to the word.  ``quality``
    holds the id and ``weight`` (above 0) of documents that are drawn more or less likely than
    others, whose weight is 1; each id once.  The draw depends on the seed, the id and the text
    alone, so reruns agree; equal rows are drawn one after the other.  NULL and empty texts have no
    words and are never taken; NULL is a source like any other; an empty table gives no rows.  An
    added column replaces one of its name.
    """
    text = F.col(text_column)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column).cast("string"), text), 11)
    # Texts are counted before the join, so that it moves them only if they are carried.
    rows = docs.select(
        carried(docs, carry).alias("doc"), F.col(id_column).alias("id"), word_count(text).alias("size"), draw.alias("draw"),
        F.coalesce(F.concat(F.lit("="), source_column), F.lit("")).alias("group"), F.col(source_column).alias("source"),
    )
    weight = F.lit(1.0)
    if quality is not None:
        rows = rows.join(quality.select(F.col(id_column).alias("id"), "weight"), "id", "left")
        weight = F.coalesce("weight", F.lit(1.0))
    # The largest keys u**(1/weight) have the first places, from 0 to just below 1.
    key = F.pow((F.col("draw") + F.lit(0.5)) / F.lit(float(1 << 53)), 1 / weight)
    place = F.least(1 - key, F.lit(1 - 2.0**-53)).alias("place")
    rows = materialize(rows.select("doc", "size", "draw", "group", "source", place), "mix-documents")
    sizes = materialize(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    planned = source_targets(sizes, weights, share, most_epochs).withColumns({
        "words": F.round("target").cast("long"), "group": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
    })
    epochs = F.when(F.col("source_size") > 0, F.expr("words div source_size")).otherwise(0)
    planned = materialize(planned.withColumn("epochs", epochs).withColumn("budget", F.expr("words - epochs * source_size")), "source-plans")
    budgets = planned.where("source_size > 0").select("group", F.lit(0).cast("long").alias("slice"), "budget")
    slice_at = lambda level: F.expr(f"cast(floor(place * pow({_SLICES}D, {level})) as long)")
    for level in range(_NARROWINGS):
        inside = rows.where("size > 0").select("group", "size", "place", slice_at(level).alias("slice"))
        inside = inside.join(budgets.select("group", "slice"), ["group", "slice"])
        budgets = materialize(_narrowed(inside, budgets, level), "mix-budgets")
    ends = planned.join(budgets.select("group", F.col("slice").alias("last"), F.col("budget").alias("left")), "group", "left")
    ends = materialize(ends.select("group", "source_size", "target", "epochs", "last", "left"), "mix-ends")
    found = rows.join(ends, "group").withColumn("slice", slice_at(_NARROWINGS))
    at_end = (F.col("size") > 0) & (F.col("slice") == F.col("last"))
    clear = found.where(~F.coalesce(at_end, F.lit(False))).withColumn("again", F.when(F.col("slice") < F.col("last"), F.col("size")).otherwise(0))
    before = Window.partitionBy("group").orderBy("place", F.desc("draw"), "size").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("left") - F.coalesce(F.sum("size").over(before), F.lit(0))
    sorted_ones = found.where(at_end).withColumn("again", F.greatest(F.lit(0), F.least("size", room)))
    return unpack(clear.unionByName(sorted_ones), "doc", {
        "size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"),
        "taken": F.col("epochs") * F.col("size") + F.col("again"),
    })


def mixed_texts(mix: DataFrame, text_column: str = "text") -> DataFrame:
    """One row for each time the mix of :func:`mix_sources` reads a document, with ``copy`` from 0.

    The last copy of a document in which a budget ends holds only the words up to there.
    """
    copies = F.expr("sequence(0L, (taken - 1) div size)")
    rows = mix.where("taken > 0").select("*", F.explode(copies).alias("copy"))
    words = F.least("size", F.col("taken") - F.col("copy") * F.col("size"))
    # Cut behind each word, so that the white space before a word stays with it.
    cut = F.array_join(F.slice(F.split(text_column, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), words.cast("int")), "")
    return rows.withColumn(text_column, F.when(words < F.col("size"), cut).otherwise(F.col(text_column)))


def quality_weights(labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality") -> DataFrame:
    """The id and ``weight`` of labelled documents: :data:`GOOD` if any label is above 0, else :data:`BAD`."""
    known = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    return known.groupBy(id_column).agg(F.when(F.max(label_column) > 0, GOOD).otherwise(BAD).alias("weight"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a training mix takes, with good documents drawn first."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    mix = mix_sources(docs, quality_weights(read(spark, folder, "labels")), carry=["doc_id", "source"])
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")
