"""Ranked lexical search against scoring every pair, on texts made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

from relform.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def by_brute_force(items, docs, best):
    counts = [(i, terms(t)) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    texts = defaultdict(set)
    for item, text in items:
        texts[item].add(text or "")
    out = {}
    for item, own in texts.items():
        wanted, scores = sum((terms(t) for t in own), Counter()), []
        for i, c in counts:
            long = 75 + 25 * sum(c.values()) * n // max(1, total)
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * long))
                for t, times in wanted.items() if t in c
            )
            if score:
                scores.append((-score, math.inf if i is None else i, i))
        out[item] = [(r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scores, key=lambda x: x[:2])[:best])]
    return {item: found for item, found in out.items() if found}


def found(items, docs, spark, best):
    items = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(5)
    got = defaultdict(list)
    for r in ranked_search.search_documents(items, docs, best).collect():
        got[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    return {item: sorted(rows) for item, rows in got.items()}


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "_MATCHES_AT_ONCE", 500)
    rng = random.Random(1)
    words = ["alpha", "Beta", "GAMMA", "délta", "É", "été", "a1", "x_y", "中文", "ÀB", *(f"w{i}" for i in range(60))]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "-", "\n", ", ", "\x7f"]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 5, 40]))) for i in range(300)]
    docs += [(500, None), (501, ""), (502, "..."), (503, "w1 " * 40_000), (7, "alpha w1"), (7, "alpha w1"), (None, "alpha w1")]
    items = [(i, text(12)) for i in range(20)] + [(20, None), (21, "nowhere"), (3, "alpha"), (3, "alpha"), (22, "w1 w1 w2")]
    assert found(items, docs, spark, 7) == by_brute_force(items, docs, 7)


def test_many_items_are_searched_for_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 3)
    items, docs = [(i, f"w{i} w{i + 1}") for i in range(10)], [(i, f"w{i} and more") for i in range(12)]
    assert found(items, docs, spark, 3) == by_brute_force(items, docs, 3)


def test_without_items_or_documents_nothing_is_found(spark):
    assert found([], [(1, "a")], spark, 3) == {}
    assert found([(1, "a")], [], spark, 3) == {}
