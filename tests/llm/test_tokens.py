"""Token ids, packing, training shards and piece lattices; the texts are made up for the tests."""

import itertools
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from relform.llm import packing, piece_lattice, tokens, training_order

TEXTS = [
    "", "a", " a b", "x  y\n\n z", "don't stop's <|endoftext|> now", "x <|endoftext|> y", "a<|endoftext|><|endoftext|>b <|endoftext", "x  <|endoftext|>  y",
    "nb\x1csp é ñ 漢字 😀 tab\t\ttab",
    "1 22 333 !!! ..a", "a\n b \nc", "trail ", "trail  ", "word " * 3000, "▁ sign",
]


def test_ids_equal_those_of_the_tokenizer():
    path = tokens.default_vocabulary()
    reference = Tokenizer.from_file(path)
    coded = tokens.encoder(path).encode_batch(pa.array(TEXTS))
    for text, ids in zip(TEXTS, coded.to_pylist()):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(5))
def test_plan_uses_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = {int(v): int(n) for v, n in zip(rng.integers(1, 65, 40), rng.integers(1, 10 ** (seed + 1), 40))}
    used = Counter()
    for lengths, times in packing.plan_sequences(counts, 64):
        assert sum(lengths) <= 64 and times > 0
        for v in lengths:
            used[v] += times
    assert used == counts


def test_exact_complements_fill_sequences():
    assert sum(n for _, n in packing.plan_sequences({60: 5, 4: 5, 30: 2, 33: 2, 1: 2, 20: 3, 10: 1, 14: 1}, 64)) == 5 + 2 + 2


def test_packed_pieces_leave_no_gaps(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])] + [(3, "again")], "doc_id long, text string")
    found = packing.pack_pieces(tokens.token_pieces(docs, 64), 64).toPandas()
    coded = tokens.encoder(tokens.default_vocabulary()).encode_batch(pa.array([*TEXTS, ""])).to_pylist()
    for i, ids in enumerate(coded):
        pieces = found[found.doc_id == i].sort_values("piece")
        if i != 3:
            assert b"".join(map(bytes, pieces.ids)) == ids + b"\2\0\0\0"
            assert (pieces.length.iloc[1:] == 64).all()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 64


@pytest.mark.parametrize("end", [1, 2, 1000, 4097])
def test_places_are_a_permutation(end):
    assert sorted(training_order.places(np.arange(end), 7, end).tolist()) == list(range(end))


def _write_order(docs, folder, size=4):
    stored = training_order.stored_tokens(docs)
    count = training_order.record_count(stored, 16)
    training_order.write_shards(training_order.training_records(stored, count, 1, 16), count, folder, size)
    return training_order.with_slots(training_order.read_shards(docs.sparkSession, folder, 16), folder, 16).orderBy("slot").collect()


@pytest.mark.parametrize("split_bytes", ["128m", "2k"])
def test_training_order_equals_a_permuted_stream(spark, tmp_path, split_bytes):
    """However the files are split, records are the corpus in order, cut and permuted."""
    texts = [*TEXTS, *(f"text number {i} " * (i % 9 * 7) for i in range(300)), None, "long " * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(3, "doc_id")
    rows.write.option("parquet.block.size", 2048).parquet(str(tmp_path / "docs"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = _write_order(spark.read.parquet(str(tmp_path / "docs")), str(tmp_path / "shards"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    stored = spark.read.parquet(str(tmp_path / "docs")).select("doc_id", "_metadata.file_path", "_metadata.row_index").collect()
    order = [r["doc_id"] for r in sorted(stored, key=lambda r: (r["file_path"], r["row_index"]))]
    coded = tokens.encoder(tokens.default_vocabulary()).encode_batch(pa.array([t or "" for t in texts])).to_pylist()
    stream = [(d, n, i) for d in order for n, i in enumerate([*np.frombuffer(coded[d], "<u4").tolist(), tokens.END_OF_TEXT])]
    want = {}
    for number, slot in enumerate(training_order.places(np.arange(-(-len(stream) // 16)), 1, -(-len(stream) // 16)).tolist()):
        part = stream[number * 16 : number * 16 + 16]
        want[slot] = (*part[0][:2], [i for *_, i in part] + [tokens.END_OF_TEXT] * (16 - len(part)))
    assert [r["slot"] for r in got] == list(range(len(want)))
    assert [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got] == [want[s] for s in range(len(want))]
    assert all(r["slot"] == r["shard"] * 4 + r["position"] for r in got)
    files = [os.path.join(d, f) for d, _, names in os.walk(tmp_path / "shards") for f in names if f.startswith("part-")]
    assert len(files) == -(-len(want) // 4) and all(os.path.getsize(f) % training_order.record_type(16).itemsize == 0 for f in files)


def test_training_can_go_on_from_any_slot(spark, tmp_path):
    docs = [(i, f"text number {i} " * (i % 9)) for i in range(60)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    folder = str(tmp_path / "shards")
    whole = _write_order(spark.read.parquet(str(tmp_path / "docs")), folder, 20)
    for slot, count in ((0, 3), (7, 20), (len(whole) - 2, 5), (len(whole), 5)):
        assert training_order.read_from(spark, folder, slot, count, 16).collect() == whole[slot : slot + count]


def test_ids_that_do_not_fit_stop_the_job(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    with pytest.raises(Exception, match="does not fit 2 bytes"):
        training_order.stored_tokens(docs, end_id=70_000)
    stored = training_order.stored_tokens(docs, end_id=70_000, id_bytes=4)
    record = training_order.training_records(stored, 1, 1, 4, 70_000, 4).first()["record"]
    assert np.frombuffer(bytes(record) + b"\n", training_order.record_type(4, 4))["ids"][0, 1:].tolist() == [70_000] * 3


def test_an_empty_table_has_an_empty_order(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert training_order.training_order(spark, str(tmp_path)).count() == 0


def _lattice():
    pieces = [("", 0.0)] * 256 + [("▁", -3.0), ("a", -2.0), ("b", -2.5), ("ab", -4.4), ("▁a", -4.9), ("ba", -4.0), ("aba", -7.0)]
    return piece_lattice.PieceLattice(pieces, list(range(256)))


def test_best_cuts_equal_brute_force():
    lattice = _lattice()
    for word in map("".join, itertools.chain(*(itertools.product("ab", repeat=n) for n in range(6)))):
        text, scores = "▁" + word, []
        for ends in itertools.product([0, 1], repeat=len(text) - 1):
            cuts = [0, *(i + 1 for i, e in enumerate(ends) if e), len(text)]
            parts = [text[a:b] for a, b in zip(cuts, cuts[1:])]
            if all(p in lattice.pieces for p in parts):
                scores.append(sum(lattice.pieces[p][1] for p in parts))
        assert np.allclose([s for s, _ in lattice.best_cuts(word, 4)], sorted(scores, reverse=True)[:4])
        ids, best, loss = lattice.best_of([word])
        assert np.isclose(best[0], max(scores))
        assert np.isclose(loss[0], sorted(scores)[-1] - sorted(scores)[-2]) if len(scores) > 1 else np.isinf(loss[0])


def test_best_cuts_of_a_text_combine_those_of_its_words():
    lattice = _lattice()
    row = lattice.encode_batch(pa.array(["aba ab b"]), 4).to_pylist()[0]
    words = [[s for s, _ in lattice.best_cuts(w, 9)] for w in ("aba", "ab", "b")]
    want = sorted(map(sum, itertools.product(*words)), reverse=True)[:4]
    assert np.allclose([row["score"], *(o["score"] for o in row["others"])], want)


def test_a_later_call_can_ask_for_more_cuts():
    lattice, texts = _lattice(), pa.array(["aba"])
    lattice.encode_batch(texts, 2)
    assert lattice.encode_batch(texts, 4) == _lattice().encode_batch(texts, 4)


def test_pieces_of_several_spaces_are_used():
    spaces = [("▁▁", -3.0), ("▁▁▁", -3.0), ("▁▁▁▁▁", -3.0)]
    lattice = piece_lattice.PieceLattice([("", 0.0)] * 256 + [("▁", -3.0), ("a", -2.0), ("b", -2.5), ("ab", -4.4), ("▁a", -4.9), *spaces], list(range(256)))
    for text in ("a    b", "  ab", "b   ", "a  b      a ab  ", "   ", "a b"):
        whole, scores = "▁" + text.replace(" ", "▁"), []
        for ends in itertools.product([0, 1], repeat=len(whole) - 1):
            cuts = [0, *(i + 1 for i, e in enumerate(ends) if e), len(whole)]
            parts = [whole[a:b] for a, b in zip(cuts, cuts[1:])]
            if all(p in lattice.pieces for p in parts):
                scores.append(sum(lattice.pieces[p][1] for p in parts))
        row = lattice.encode_batch(pa.array(["b", text, "a"]), 4).to_pylist()[1]
        assert np.allclose([row["score"], *(o["score"] for o in row["others"])], sorted(scores, reverse=True)[:4])
        assert lattice.decode_batch(pa.array([row["ids"]])).to_pylist() == [text.encode()]


def test_long_runs_of_spaces_take_the_fewest_pieces():
    lattice = piece_lattice.lattice(piece_lattice.default_model())
    rows = lattice.encode_batch(pa.array(["a" + " " * n + "b" for n in (4, 40, 3001)]), 3).to_pylist()
    assert [len(r["ids"]) // 4 for r in rows] == [3, 5, 190]
    assert all(len(r["others"]) == 2 for r in rows)


def test_decoding_gives_the_text_again(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "doc_id long, text string")
    assert all(r["same_text"] for r in piece_lattice.cut_documents(docs).collect())


def test_the_models_own_ids_and_about_as_many_pieces(spark):
    texts = [*TEXTS, "", "  two  spaces ", "\tx\n y", "a▁ b▁", "the cat sat on the mat and thought about the unthinkable " * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = sentencepiece.SentencePieceProcessor(model_file=piece_lattice.default_model())
    found = {r["doc_id"]: r for r in piece_lattice.cut_documents(docs).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i]["model_ids"], "<u4").tolist() == model.encode(text), text
    best, own = (sum(len(r[c]) for r in found.values()) for c in ("ids", "model_ids"))
    assert best <= 1.02 * own
