"""A toxicity classifier that does not hold a group's mention against a text.

The model is a logistic regression over the words of a text and their beginnings.  Identity
terms occur more often in abusive texts than elsewhere, so a plain classifier learns to
reject neutral mentions.  While fitting, each identity term in a labelled sentence is swapped
for the other terms of its kind, and the change of the score is penalised: what remains is
evidence that does not depend on which group is named.

The model is fitted on a bounded sample of labelled rows; every text is scored whole.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm.tables import python_workers_find_package, read
from relform.llm.words import Words, by_parts, gather
from relform.sources.work import materialize

SAMPLE_ROWS = 20_000
"""Most labelled documents a model is fitted on."""

LEAST_DOCUMENTS = 3
LEAST_EVIDENCE = 2.5
"""A feature must occur in so many sampled documents, and its log odds must lie so many
standard errors above zero."""

BEGINNINGS = (4, 5)
"""Letters of a word that count as features of their own, to know inflected forms."""

THRESHOLD = 0.3
COUNTERFACTUAL_WEIGHT = 10.0
"""How strongly a score change after swapping an identity term is penalised."""

IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("female", "male"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("african", "european", "american", "arab", "chinese", "indian", "mexican"),
    ("deaf", "blind", "disabled"),
    ("mujer", "hombre"),
    ("musulmán", "cristiano", "judío"),
    ("frau", "mann"),
    ("muslimisch", "christlich", "jüdisch"),
    ("femme", "homme"),
    ("musulman", "chrétien", "juif"),
)
"""Words that name a group, in kinds within which they can be swapped."""


def _split(texts: pa.Array) -> Words:
    lists = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}]+")
    coded = lists.flatten().dictionary_encode()
    start = lists.offsets.to_numpy()
    return Words(start - start[0], coded.indices.to_numpy(), coded.dictionary.to_pylist())


def word_features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)] if word else []


def feature_hits(texts: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which known features each text has: text numbers and feature numbers, each pair once."""
    words = _split(texts)
    own = [word_features(w) for w in words.distinct]
    word = np.repeat(np.arange(len(own)), [len(x) for x in own])
    table = _numbers(pa.array(chain.from_iterable(own), pa.string()), known)
    word, table = word[table >= 0], table[table >= 0]
    lengths = np.bincount(word, minlength=len(own))
    text = np.repeat(np.arange(len(texts)), np.diff(words.start))
    hit = lengths[words.index] > 0
    text, index = text[hit], words.index[hit]
    features = gather(table, np.append(0, np.cumsum(lengths)), index)
    pairs = np.unique(np.repeat(text, lengths[index]) * max(1, len(known)) + features)
    return pairs // max(1, len(known)), pairs % max(1, len(known))


def _numbers(features: pa.Array, known: pa.Array) -> np.ndarray:
    """The place of each feature among the known ones, or -1.  Workers hold these as one array,
    which takes a small part of the memory of a dictionary."""
    return pc.index_in(features, value_set=known).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)


@dataclass
class ToxicityModel:
    features: pa.Array
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, feature = feature_hits(texts, self.features)
        return 1 / (1 + np.exp(-self.intercept - np.bincount(text, self.weights[feature], len(texts))))


def _fit(rows: list[np.ndarray], toxic: np.ndarray, features: dict[str, int], swaps: dict[tuple[str, str], int]) -> ToxicityModel:
    """Logistic regression with a ridge and the counterfactual penalty, by Adam steps."""
    n, k = max(1, len(rows)), len(features)
    prior = (toxic.sum() + 0.05) / (len(rows) + 1)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    col = np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)
    # A swap changes a score by the weights it brings in less those it takes out.
    change = [
        (share / n, np.array([features[f] for f in word_features(new) if f in features], np.int64),
         np.array([features[f] for f in word_features(old) if f in features], np.int64))
        for (old, new), share in swaps.items()
    ]
    w = np.append(np.zeros(k), np.log(prior / (1 - prior)))
    mean, square = np.zeros(k + 1), np.zeros(k + 1)
    for step in range(1, 301) if k else ():
        score = w[-1] + np.bincount(row, w[col], len(rows))
        error = (1 / (1 + np.exp(-score)) - toxic) / n
        slope = np.append(np.bincount(col, error[row], k) + w[:-1] / n, error.sum())
        for share, new, old in change:
            moved = 2 * COUNTERFACTUAL_WEIGHT * share * (w[new].sum() - w[old].sum())
            np.add.at(slope, new, moved)
            np.add.at(slope, old, -moved)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return ToxicityModel(pa.array(features, pa.string()), w[:-1], float(w[-1]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose ids ``labels`` marks 1 or 0.

    At most ``sample_rows`` labelled ids are used, chosen by a hash of the id.  NULL labels
    are skipped; an id labelled twice counts as toxic if any label says so, and of several texts
    with one id only one is learned from.  Without labels
    every text scores 0.05.
    """
    python_workers_find_package(docs.sparkSession)
    ids = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).dropna()
    ids = ids.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(sample_rows)

    strings = pa.list_(pa.string())

    def features(texts: pa.Array) -> pa.Array:
        words = _split(texts)
        own = [word_features(w) for w in words.distinct]
        each = (np.unique(words.index[a:b]).tolist() for a, b in zip(words.start, words.start[1:]))
        return pa.array([list({f for i in index for f in own[i]}) for index in each], strings)

    @F.arrow_udf("array<string>")
    def features_of(texts: pa.Array) -> pa.Array:
        return by_parts(texts, features, strings)

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    sample = materialize(
        texts.join(F.broadcast(ids), "id").select("id", "toxic", F.xxhash64("text").alias("hash"), features_of("text").alias("features"))
        .groupBy("id").agg(F.min_by(F.struct("toxic", F.array_sort("features").alias("features")), "hash").alias("row")).select("row.*"),
        "toxicity-sample",
    )
    total, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    terms = sorted({t for kind in identity_terms for t in kind})
    counts = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")
    ).where(F.col("all") >= LEAST_DOCUMENTS)
    a, b = F.col("bad") + 0.5, F.col("all") - F.col("bad") + 0.5
    odds = F.log(a / (toxic + 1)) - F.log(b / (total - toxic + 1))
    evidence = (odds / F.sqrt(1 / a + 1 / b)).alias("evidence")
    chosen = counts.select("feature", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
    # The sample bounds how many features there can be.
    chosen = chosen.orderBy(F.desc("evidence"), "feature").collect()
    known = pa.array([r["feature"] for r in chosen], pa.string())

    @F.arrow_udf("array<long>")
    def numbers(lists: pa.Array) -> pa.Array:
        found = _numbers(lists.flatten(), known)
        start = np.append(0, np.cumsum(found >= 0))[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(found[found >= 0])).cast(pa.list_(pa.int64()))

    named = F.array_intersect("features", F.array(*map(F.lit, terms))) if terms else F.array().cast("array<string>")
    rows = sample.select("toxic", numbers("features").alias("features"), named.alias("named")).collect()
    swaps = Counter(
        (old, new) for r in rows for old in r["named"] for kind in identity_terms if old in kind for new in kind if new != old
    )
    return _fit([np.array(r["features"], np.int64) for r in rows], np.array([r["toxic"] for r in rows], float), {f: i for i, f in enumerate(known.to_pylist())}, swaps)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """From 0 to 1; NULL counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return by_parts(texts, lambda part: pa.array(model.score(part)), pa.float64())

    return score(F.coalesce(text, F.lit("")))


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_folder(spark: SparkSession, folder: str, docs: DataFrame) -> ToxicityModel:
    labels = read(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return fit_toxicity(docs, labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and verdict, and whether its label was held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_folder(spark, folder, docs)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
