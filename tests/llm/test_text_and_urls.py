"""Pseudonyms, toxicity, shards, url verdicts and vector search on small inputs made up for the
tests; no personal value below is real."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from relform.llm import pii, sharding, top_products, toxicity, url_trust


def test_pseudonyms_keep_format_validity_and_links(spark):
    texts = [
        "call +1 (017) 555-7713 or 017-555-7713", "card 4539578763621486, 4539-5787-6362-1486, wrong 4539578763621487",
        "a.b99@mail7.example.com", "ip 103.6.105.89, not 300.1.1.1 or 4.0.", "born 1980-02-29 = 29.02.1980, not 1981-02-29",
        "DE89 3704 0044 0532 0130 00", None, "", "plain",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, values_replaced string")
    rows = sorted(pii.pseudonymize(docs, "key").collect(), key=lambda r: r["doc_id"])
    new = [r["text"] for r in rows]
    assert [r["values_replaced"] for r in rows] == [2, 2, 1, 1, 2, 1, 0, 0, 0]
    assert new[6:] == texts[6:] and new[0] != texts[0]
    assert new[0].split("(")[1][:3] + new[0].split(") ")[1][:8] == new[0].split(" or ")[1].replace("-", "", 1)
    card, grouped = new[1][5:21], new[1][23:42]
    digits = [int(c) for c in reversed(card)]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert grouped.replace("-", "") == card != "4539578763621486" and new[1].endswith("4539578763621487")
    assert new[2].endswith("@mail7.example.com") and new[2] != texts[2]
    assert new[3].endswith("not 300.1.1.1 or 4.0.") and max(map(int, new[3][3:].split(",")[0].split("."))) < 256
    iso, other = new[4][5:15], new[4][18:28]
    assert iso.split("-") == other.split(".")[::-1] and new[4].endswith("1981-02-29")


def _replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r["text"], r["values_replaced"]) for r in sorted(pii.pseudonymize(docs, "key").collect(), key=lambda r: r["doc_id"])]


def test_a_phone_ends_where_another_value_starts(spark):
    phones = ["+1 (826) 555-4081", "826-555-4081", "+49 171 55 50 17"]
    values = ["190.137.12.7", "1980-02-29", "29.02.1980", "4539578763621486", "4539 5787 6362 1486", "123-45-6789", "826-555-4082"]
    alone = dict(zip(phones + values, _replaced(spark, phones + values)))
    pairs = [(p, v) for p in phones for v in values]
    assert _replaced(spark, [f"{p} {v}" for p, v in pairs]) == [(f"{alone[p][0]} {alone[v][0]}", 2) for p, v in pairs]
    assert _replaced(spark, [f"{p} 42" for p in phones[:2]]) == [(f"{alone[p][0]} 42", 1) for p in phones[:2]]


def test_an_iban_ends_before_the_next_word(spark):
    ibans = ["AT61 1904 3002 3457 3201", "ES9121000418450200051332", "NO93 8601 1117 947"]
    alone = [text for text, _ in _replaced(spark, ibans)]
    assert not set(alone) & set(ibans)
    for after in ("BIC", "SWIFT", "42", "2024 EUR"):
        assert _replaced(spark, [f"{v} {after}" for v in ibans]) == [(f"{new} {after}", 1) for new in alone]


def test_phones_are_found_in_common_notations(spark):
    same = [
        ["+49 30 1234567", "+49 (0)30 1234567", "+49301234567", "030 1234567", "(030) 1234567", "030/1234567"],
        ["(555)123-4567", "+1 (555)123-4567", "+15551234567", "(555) 1234567", "555.123.4567"],
        ["+44 20 7946 0958", "020 7946 0958", "+44 (0)20 7946 0958"], ["+33 6 12 34 56 78", "06 12 34 56 78"],
        ["+81 3 1234 5678"], ["+43 1 512 45 67"], ["+91 98765 43210"], ["+55 11 91234-5678"],
    ]
    for phones in same:
        found = _replaced(spark, [f"{p} 42" for p in phones[:2]] + phones)
        assert all(n == 1 for _, n in found), found
        assert len({"".join(filter(str.isdigit, text))[-9:] for text, _ in found[len(phones[:2]):]}) == 1, found
    others = ["in 2019 12345 of 67890", "3.14159265358", "2024 10 11", "0.1234567890"]
    assert _replaced(spark, others) == [(t, 0) for t in others]


def test_permutation_is_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    assert numbers.select(pii.permute_characters(F.col("n"), "t", F.lit("k")).alias("p")).distinct().count() == 1000


def _labelled(spark, rows):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], "doc_id long, toxic int")


def test_swapped_identity_terms_hardly_change_the_score(spark):
    rows = [("muslim people are awful", 1), ("awful thing", 1), ("muslim neighbours cook", 1)] * 20 + [("people cook", 0), ("a fine thing", 0)] * 60
    docs, labels = _labelled(spark, rows)
    fair, plain = toxicity.fit_toxicity(docs, labels), toxicity.fit_toxicity(docs, labels, identity_terms=())
    texts = spark.createDataFrame([("muslim neighbours",), ("christian neighbours",), ("awful",), (None,)], "t string")
    scores = lambda model: [r[0] for r in texts.coalesce(1).select(toxicity.toxicity_score(F.col("t"), model)).collect()]
    a, b = scores(fair), scores(plain)
    assert abs(a[0] - a[1]) < 0.5 * abs(b[0] - b[1])
    assert a[2] > 0.5 > a[3]


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = toxicity.toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = found.where("held_out and toxic is not null").select("toxic", "predicted").collect()
    caught = sum(r["toxic"] and r["predicted"] for r in rows)
    assert caught > 0.8 * sum(r["toxic"] for r in rows)
    assert caught > 0.9 * sum(r["predicted"] for r in rows)


def test_without_labels_every_text_scores_low(spark):
    docs, labels = _labelled(spark, [("text", None)])
    assert math.isclose(toxicity.fit_toxicity(docs, labels).score(pa.array(["text"]))[0], 0.05)


def test_a_new_shard_only_takes_rows_for_itself(spark):
    rows = spark.range(4000).select("id", *(sharding.shard_of(F.col("id"), [1] * n).alias(f"s{n}") for n in (4, 5)),
                                    sharding.shard_of(F.col("id"), [1, 3]).alias("weighted"))
    found = sharding.with_slots(rows, "s4").toPandas()
    assert ((found.s4 == found.s5) | (found.s5 == 4)).all() and 600 < (found.s5 == 4).sum() < 1000
    assert 2800 < (found.weighted == 1).sum() < 3200
    for _, shard in found.groupby("s4"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_distrust_flows_back_to_those_who_link(spark):
    pages = [
        (1, "http://A.com/x?q", '<a href="//good.org/">'), (2, "http://good.org", ""), (3, "http://x.net/fr/1", None),
        (4, "http://spam.org/#a", '<a href="http://x.net/fr/1">'), (5, None, None), (6, "no scheme", ""), (7, "http://www.example.com/en/", ""),
    ]
    found = url_trust.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in found} == {
        1: ("a.com", "/x", "com/", "allow"), 2: ("good.org", "", None, "allow"), 3: ("x.net", "/fr/1", "net/fr/", "block"),
        4: ("spam.org", "/", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
    }


def test_distrust_does_not_shrink_with_the_number_of_linking_hosts(spark):
    pages = [(0, "http://x.net/fr/1", "")] + [(i, f"http://spam{i}.org/", '<a href="http://x.net/fr/1">') for i in range(1, 6)]
    found = url_trust.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["verdict"] for r in found} == {"block"}


def test_one_bad_link_among_many_is_forgiven(spark):
    links = "".join(f'<a href="http://good{i}.org/">' for i in range(200)) + '<a href="http://x.net/fr/1">'
    pages = [(0, "http://x.net/fr/1", ""), (1, "http://directory.org/", links), (2, "http://next.org/", '<a href="http://directory.org">')]
    found = url_trust.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {0: "block", 1: "allow", 2: "allow"}


def test_host_scores_equal_adding_up_by_hand(spark):
    rng = np.random.default_rng(3)
    hosts, n = [f"h{i}" for i in range(12)], 12
    linked = rng.random((n, n)) < 0.25
    np.fill_diagonal(linked, False)
    verdicts = [["allow", "block", None][i % 3] for i in range(n)]
    pages = spark.createDataFrame(list(zip(hosts, verdicts)), "host string, verdict string")
    links = spark.createDataFrame([(hosts[a], hosts[b]) for a, b in np.argwhere(linked)] * 2 + [("h1", "h1")], "source string, target string")
    share = linked / np.maximum(1, linked.sum(1, keepdims=True))
    good, bad = (np.array([(v == kind) * (1 - url_trust.DAMPING) for v in verdicts]) for kind in ("allow", "block"))
    trust, distrust = good, bad
    for _ in range(200):
        trust, distrust = good + url_trust.DAMPING * share.T @ trust, bad + url_trust.DAMPING * share @ distrust
    found = {r["host"]: (r["trust"], r["distrust"]) for r in url_trust.host_scores(pages, links).collect()}
    assert np.allclose([found[h] for h in hosts], np.column_stack([trust, distrust]), atol=2e-3)


def test_secrets_of_any_length_are_replaced(spark):
    secrets = ["0123456789abcdef" * n for n in (2, 4, 5, 40)]
    found = _replaced(spark, [f"token={s} end" for s in secrets] + [f"hash {secrets[0]}"])
    assert [n for _, n in found] == [1, 1, 1, 1, 0]
    for secret, (text, _) in zip(secrets, found):
        new = text[6:-4]
        assert len(new) == len(secret) and new != secret and set(new) <= set("0123456789abcdef")
        # No part is shifted like another one.
        shifts = [(int(a, 16) - int(b, 16)) % 16 for a, b in zip(secret, new)]
        assert len(secret) < 128 or shifts[:32] != shifts[32:64]


def test_an_input_column_of_counts_can_stay(spark):
    docs = spark.createDataFrame([(1, "ip 103.6.105.89", "mine")], "doc_id long, text string, values_replaced string")
    row = pii.pseudonymize(docs, "key", count_column=None).first()
    assert row["values_replaced"] == "mine" and row["text"] != "ip 103.6.105.89"


def test_the_public_key_is_warned_about(monkeypatch):
    monkeypatch.setenv(pii.KEY_VARIABLE, "own")
    assert pii.secret_key() == "own"
    monkeypatch.delenv(pii.KEY_VARIABLE)
    with pytest.warns(UserWarning, match="can be undone"):
        assert pii.secret_key() == pii.KEY


def test_repeated_ids_are_learned_from_once(spark):
    docs = spark.createDataFrame([(1, "awful")] * 50 + [(i, "awful thing") for i in range(2, 9)] + [(i, "nice thing") for i in range(9, 60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 9)) for i in range(1, 60)], "doc_id long, toxic int")
    once = toxicity.fit_toxicity(docs.distinct(), labels)
    again = toxicity.fit_toxicity(docs, labels)
    assert once.features == again.features and np.allclose(once.weights, again.weights)


@pytest.mark.parametrize("block", [7, 4096])
def test_largest_products_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(top_products, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(1)
    matrix = rng.integers(-40, 40, (60, 5)) * rng.integers(1, 9, (60, 1))
    matrix[20:40] = matrix[20]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    vectors = spark.createDataFrame([*rows, (99, None), (None, [1, 1, 1, 1, 1])], "id long, vector array<long>")
    found = {tuple(r) for r in top_products.largest_products(vectors, vectors.where("id % 10 = 0"), 5).collect()}
    want = set()
    for q in range(0, 60, 10):
        best = sorted((-int(matrix[q] @ v), i) for i, v in enumerate(matrix) if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert found == want


def test_no_vectors_give_no_rows(spark):
    none = spark.createDataFrame([], "id long, vector array<long>")
    assert top_products.largest_products(none, none).count() == 0
