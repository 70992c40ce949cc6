"""Mixing sources to target weights, on documents made up for the tests."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from relform.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string"


def fair_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Targets by handing out the words in many small portions."""
    total = sum(sizes) * share
    low, high = 0.0, total + 1
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(most * s, w * level) for s, w in zip(sizes, weights)) < total else (low, level)
    return [min(most * s, w * low) for s, w in zip(sizes, weights)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"s{i % 3}" if i % 7 else None, "word\t " * (i % 11), "clash") for i in range(400)]
    rows += [(1000, "huge", "a b\n" * 30_000, "x"), (1001, "empty", None, None), (1001, "empty", " \n", None)]
    rows += [(5, "s2", "word " * 5, "clash")] * 3 + [(None, "s0", "no id here", "y")]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_meet_their_targets(spark, docs):
    mix = mixing.mix_sources(docs).collect()
    assert len(mix) == docs.count()
    sources = defaultdict(list)
    for row in mix:
        assert row["size"] == len((row["text"] or "").split())
        assert 0 <= row["taken"] <= 2 * row["size"]
        sources[row["source"]].append(row)
    names = sorted(filter(None, sources)) + [None]
    sizes = [sum(r["size"] for r in sources[n]) for n in names]
    weights = [(3, 1, 2)[i % 3] for i in range(len(names))]
    for name, size, target in zip(names, sizes, fair_targets(sizes, weights, 1.5, 2)):
        rows = sources[name]
        assert {r["source_size"] for r in rows} == {size}
        assert rows[0]["target"] == pytest.approx(target, abs=1e-3)
        assert sum(r["taken"] for r in rows) == pytest.approx(target, abs=0.51)
        # Whole epochs come first: no document is a whole reading behind another.
        whole = {r["taken"] // r["size"] for r in rows if r["size"]}
        assert not whole or max(whole) - min(whole) <= 1


def test_reruns_and_other_partitions_agree(docs):
    take = lambda df: sorted((str(r["doc_id"]), r["size"], r["taken"]) for r in mixing.mix_sources(df, carry=["doc_id"]).collect())
    assert take(docs) == take(docs.repartition(7))


def test_good_documents_are_drawn_first(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one").alias("source"), F.lit("a b c").alias("text"))
    quality = docs.select("doc_id", F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(0.25).alias("weight"))
    mix = mixing.mix_sources(docs, quality, share=0.5)
    good, bad = (mix.where(F.col("doc_id") % 2 == odd).agg(F.sum("taken")).first()[0] for odd in (0, 1))
    assert good + bad == 6000
    assert good > 5 * bad


def test_texts_are_repeated_and_cut_at_the_budget(docs):
    texts = mixing.mixed_texts(mixing.mix_sources(docs))
    counted = texts.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("words"), F.first("target").alias("target"))
    for row in counted.collect():
        assert row["words"] == pytest.approx(row["target"], abs=0.51)


def test_empty_table_gives_no_rows(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_labels_become_weights(spark):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, None), (None, 1)], "doc_id long, quality int")
    assert dict(map(tuple, mixing.quality_weights(labels).collect())) == {1: mixing.GOOD, 2: mixing.BAD}
