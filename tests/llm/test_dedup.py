"""Exact and near duplicates against brute force, on small texts made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from relform.llm import exact_dedup, near_dedup
from relform.operators.components import connected_components

LONG = "same start " * 500
ROWS = [
    (1, "a b c"), (2, "a b c"), (3, "a b  c"), (4, None), (5, ""), (6, LONG), (7, LONG + "x"), (8, LONG),
    (9, "z" * 64), (10, "z" * 65), (11, "z" * 64), (11, "z" * 64), (None, "only"), (None, "a b c"), (12, "é"), (13, "e"),
]


def test_exact_duplicates_keep_the_largest_id(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in ROWS], "doc_id long, text string, kept string")
    found = exact_dedup.find_exact_duplicates(docs).collect()
    groups = {}
    for i, t in ROWS:
        groups.setdefault(t or "", []).append(i)
    assert len(found) == len(ROWS)
    for row in found:
        ids = groups[row["text"] or ""]
        assert row["group_size"] == len(ids)
        assert row["keep_id"] == max((i for i in ids if i is not None), default=None)
    kept = [r["text"] or "" for r in found if r["kept"]]
    assert sorted(kept) == sorted(groups)
    assert any(r["text"] is None for r in found)


@pytest.mark.parametrize("find", [exact_dedup.find_exact_duplicates, near_dedup.find_near_duplicates])
def test_empty_table_gives_no_rows(spark, find):
    assert find(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprint_counts_every_shingle(spark):
    text = "One two\tTHREE four one two three four É"
    words = text.replace("\t", " ").translate(str.maketrans("ONETWHR", "onetwhr")).split(" ")
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    hashed = spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()
    bits = [sum(h[0] >> b & 1 for h in hashed) * 2 > len(hashed) for b in range(64)]
    want = sum(1 << b for b, on in enumerate(bits) if on)
    assert near_dedup.fingerprint(text.encode(), 3) % (1 << 64) == want
    assert near_dedup.fingerprint(b" \n ", 3) == 0


@pytest.mark.parametrize("max_bits", [0, 2, 4])
def test_every_close_pair_of_fingerprints_is_linked(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    base = rng.integers(-(2**63), 2**63 - 1, 40)
    flipped = [int(np.int64(x) ^ np.bitwise_xor.reduce(np.int64(1) << rng.integers(0, 64, n))) for x in base for n in (1, 2, 3, 4, 5)]
    prints = sorted({0, -1, *base.tolist(), *flipped})
    want = {(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if ((a ^ b) % (1 << 64)).bit_count() <= max_bits}
    found = near_dedup.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long"), max_bits)
    assert {tuple(r) for r in found.collect()} == want


def test_near_duplicates_keep_one_row_of_each_component(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    found = near_dedup.find_near_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    components = {}
    for row in found:
        components.setdefault(row["component_id"], []).append(row)
    for component, rows in components.items():
        assert sum(r["kept"] for r in rows) == 1
        assert component == min((r["doc_id"] for r in rows if r["doc_id"] is not None), default=None)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 130)]
    star = [(50, i) for i in range(1, 40)]
    found = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {**{i: 100 for i in range(100, 131)}, **{i: 1 for i in (*range(1, 40), 50)}}
