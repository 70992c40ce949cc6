"""Spelling variants against comparing all pairs of words, on words made up for the tests."""

import random
from collections import Counter

import pytest

from relform.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def by_brute_force(words: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in words if one_edit_apart(w, x)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def made_up_words(seed: int) -> dict[str, int]:
    """Words of few syllables and their misspellings, so that many share the same grams."""
    rng = random.Random(seed)
    base = ["".join(rng.choice(["th", "er", "on", "an", "é", "ing", "ö"]) for _ in range(rng.randint(3, 6))) for _ in range(150)]
    words = Counter()
    for w in base:
        words[w] += rng.randint(3, 60)
        for _ in range(3):
            at, letter = rng.randrange(len(w)), rng.choice("thenéx")
            for other in (w[:at] + w[at + 1 :], w[:at] + letter + w[at:], w[:at] + letter + w[at + 1 :]):
                words[other] += rng.randint(1, 12)
    return words


@pytest.mark.parametrize("seed, least_frequent", [(1, 16), (2, 1), (3, 10**6)])
def test_equals_comparing_all_pairs(spark, monkeypatch, seed, least_frequent):
    monkeypatch.setattr(spelling, "LEAST_FREQUENT", least_frequent)
    words = made_up_words(seed)
    texts = [(" ".join([w.capitalize() if n % 2 and w[0].isascii() else w] * n) + ".",) for w, n in words.items()] + [(None,), ("",), ("12 中文 -",)]
    found = spelling.spelling_variants(spark.createDataFrame(texts, "text string")).collect()
    want = by_brute_force({w: n for w, n in words.items() if len(w) >= 5 and n >= 3})
    assert len(found) == len(want)
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == want


def test_keys_of_words_are_not_sent_whole_to_every_worker(spark):
    words = spark.createDataFrame([("there", 5), ("where", 3)], "word string, n long")
    plan = spelling.near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_words_are_runs_of_latin_letters():
    assert [w.decode("latin-1") for w in spelling.words_of("Ab1cÉ-xÿ中d×eĀf _g")] == ["ab", "cÉ", "xÿ", "d×e", "f", "g"]


def test_some_gram_survives_any_edit():
    index = spelling.GramIndex({"th": 50, "he": 40, "the": 30, "er": 20})
    for word in ("ther", "there", "thethethe", "erthether", "x" * 40):
        keys = index.listed_under(word)
        for at in range(len(word)):
            assert set(keys) & set(index.looked_up(word[:at] + word[at + 1 :]))
            assert set(keys) & set(index.looked_up(word[:at] + "q" + word[at + 1 :]))


def test_empty_table_and_short_words(spark):
    nothing = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(nothing).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(nothing, least_letters=3)
