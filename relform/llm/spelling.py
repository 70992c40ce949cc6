"""Group the words of a corpus with their spelling variants.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  To
find near words without comparing all pairs, words are indexed by grams (pieces of two or more
letters) of variable length: a gram is as short as it can be without being too frequent.  A
dictionary of the frequent grams says how far each one must grow.

One edit changes at most the grams that cover one letter.  A word is therefore listed only
under its rarest grams, as many as are needed for one of them to survive any edit.  The lists
of a word's grams are merged with those of the words looked for, and every pair found is verified.

All joins of words shuffle both sides: stored words take little space, but many times as much in
memory, so they are not sent to the driver and from there to every worker.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relform.llm.tables import python_workers_find_package
from relform.llm.words import in_parts
from relform.sources.work import materialize

LEAST_LETTERS = 5
LEAST_TIMES = 3
LEADS_BY = 2
"""A near word is a word's form if it occurs at least so many times as often."""

FREQUENT_GRAMS = 50_000
"""Most grams that the dictionary of frequent ones can hold."""

LEAST_FREQUENT = 16
_LONGEST_COUNTED = 6
_WORDS_AT_ONCE = 200_000

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
"""Latin-1 bytes with ASCII capitals in lower case and all but letters (from U+00C0 on, all) as spaces."""


def words_of(text: str) -> list[bytes]:
    """Runs of ``A-Z``, ``a-z`` and U+00C0 to U+00FF in Latin-1, with ASCII capitals in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(
    docs: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES
) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words long and frequent enough."""
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            kept = {w.decode("latin-1"): n for w, n in found.items() if len(w) >= least_letters}
            found.clear()
            return pa.record_batch([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], schema=schema)

        for batch in batches:
            for part in in_parts(batch.column("text")):
                for text in part.to_pylist():
                    found.update(words_of(text))
                if len(found) > _WORDS_AT_ONCE:
                    yield counted()
        yield counted()

    texts = docs.select(F.coalesce(text_column, F.lit("")).alias("text"))
    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_times)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that occur in more words than a gram should, with their frequency.

    What counts as frequent grows with the words, so that there are never more than
    :data:`FREQUENT_GRAMS`.
    """
    grams = f"""flatten(transform(sequence(2, greatest(2, least(length(word) div 2, {_LONGEST_COUNTED}))),
        size -> transform(sequence(1, length(word) - size + 1), at -> substring(word, at, size))))"""
    counts = materialize(words.select(F.explode(F.expr(grams)).alias("gram")).groupBy("gram").count(), "gram-counts")
    every = counts.agg(F.sum("count")).first()[0] or 0
    often = max(LEAST_FREQUENT, every // FREQUENT_GRAMS)
    return {r["gram"]: r["count"] for r in counts.where(F.col("count") > often).collect()}


class GramIndex:
    """Cuts words into variable-length grams by a dictionary of frequent grams."""

    def __init__(self, frequent: dict[str, int]):
        self.frequent = frequent

    def gram_at(self, word: str, at: int, longest: int) -> str:
        """The gram that begins at a letter: two letters, and more while it is too frequent."""
        end, last = at + 2, min(len(word), at + longest)
        while end < last and word[at:end] in self.frequent:
            end += 1
        return word[at:end]

    def listed_under(self, word: str) -> list[str]:
        """The keys of the lists that hold a word of four letters or more.

        Grams within an earlier gram are left out.  No gram is longer than half the word, so the
        first and the last never overlap and some choice of grams always survives one edit.
        """
        grams, end = [], 0
        for at in range(len(word) - 1):
            gram = self.gram_at(word, at, len(word) // 2)
            if at + len(gram) > end:
                end = at + len(gram)
                grams.append((at, gram))
        chosen: list[tuple[int, str]] = []
        for gram in sorted(grams, key=lambda g: (self.frequent.get(g[1], 0), -len(g[1]), g[0])):
            chosen.append(gram)
            if affected(chosen) < len(chosen):
                break
        return [f"{len(word)} {at} {gram}" for at, gram in chosen]

    def looked_up(self, word: str) -> list[str]:
        """The keys under which words of equal length, or one letter longer, that are near can be listed."""
        keys = []
        for at in range(len(word) - 1):
            keys.append(f"{len(word)} {at} {self.gram_at(word, at, len(word) // 2)}")
            gram = self.gram_at(word, at, (len(word) + 1) // 2)
            # A letter too many comes after the gram or before it.
            keys += [f"{len(word) + 1} {at} {gram}", f"{len(word) + 1} {at + 1} {gram}"]
        return keys


def affected(grams: list[tuple[int, str]]) -> int:
    """How many of a word's grams one edit can change: the most that cover one letter."""
    return max(sum(at <= letter < at + len(gram) for at, gram in grams) for letter, _ in grams)


def near_words(words: DataFrame) -> DataFrame:
    """``one``, ``other`` and their counts ``one_n``, ``other_n``: each pair of near words once.

    ``words`` has each ``word``, of four letters or more, and its count ``n``.
    """
    spark = words.sparkSession
    python_workers_find_package(spark)
    shared = spark.sparkContext.broadcast(GramIndex(frequent_grams(words)))

    def keys(kind: str):
        @F.arrow_udf("array<string>")
        def of(batch: pa.Array) -> pa.Array:
            return pa.array(map(getattr(shared.value, kind), batch.to_pylist()), pa.list_(pa.string()))

        return F.explode(of("word")).alias("key")

    # Keys travel as hashes: two that clash only add pairs to verify.
    listed = words.select(F.col("word").alias("one"), F.col("n").alias("one_n"), keys("listed_under")).withColumn("key", F.xxhash64("key"))
    wanted = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), keys("looked_up")).withColumn("key", F.xxhash64("key"))
    # Of two words of equal length either finds the other; one of the two is enough.
    once = (F.length("one") > F.length("other")) | (F.col("one") < F.col("other"))
    near = once & (F.levenshtein("one", "other", 1) == 1)
    # A word gives many keys, so neither side is as small as the words it comes from: both are shuffled.
    pairs = listed.hint("merge").join(wanted, (listed["key"] == wanted["key"]) & near)
    return pairs.select("one", "one_n", "other", "other_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for words with a form: the last word reached from form to form.

    Every round doubles how far a word sees.  Forms are ever more frequent, so ways are short.
    """
    links = materialize(forms.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        seen = materialize(links.hint("merge").join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        links = seen.select("word", "root")
        if seen.where("moved").isEmpty():
            return links


def spelling_variants(
    docs: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS,
    least_times: int = LEAST_TIMES, leads_by: int = LEADS_BY,
) -> DataFrame:
    """One row for every word of the texts that is long and frequent enough.

    ``word`` and ``n`` (its occurrences), ``n_near`` (how many of the words are near it), ``form``
    and ``form_n`` (the most frequent near word, the first in code-point order among equals, if it
    occurs ``leads_by`` times as often; else NULL) and ``root`` (the last word reached from form to
    form; the word itself without a form).  NULL and empty texts have no words.  Words need
    ``least_letters`` letters, at least four.
    """
    if least_letters < 4:
        raise ValueError("words of fewer than four letters cannot be told apart by grams")
    python_workers_find_package(docs.sparkSession)
    words = materialize(count_words(docs, text_column, least_letters, least_times), "words")
    pairs = materialize(near_words(words), "near-words")
    sides = pairs.select(F.col("one").alias("word"), F.struct(-F.col("other_n"), "other").alias("near")).unionAll(
        pairs.select(F.col("other").alias("word"), F.struct(-F.col("one_n"), "one").alias("near")))
    best = sides.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    best = best.select("word", "n_near", (-F.col("near")["col1"]).alias("near_n"), F.col("near")["other"].alias("near"))
    leads = F.col("near_n") >= F.col("n") * leads_by
    forms = materialize(words.hint("merge").join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("near")).alias("form"), F.when(leads, F.col("near_n")).alias("form_n"),
    ), "word-forms")
    return forms.hint("merge").join(_roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
