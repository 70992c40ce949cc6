"""The registered corpus queries, column types included, against plain Python versions of what
they return.  All texts and vectors are made up for the tests."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from relform.llm import exact_dedup, mixing, near_dedup, packing, ranked_search, sharding, top_products, toxicity

SPACES = " \t\n\v\f\r"


def made_up_documents():
    rng = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "é", "中文", "delta-", "x y", "idiot", "thanks", *(f"w{i}" for i in range(40))]
    text = lambda n: "".join(rng.choice(words) + rng.choice(" \t\n\r ") for _ in range(n))
    texts = [text(rng.choice([1, 2, 3, 30, 120, 400])) for _ in range(150)]
    texts += texts[:20] + texts[:5] + [texts[7] + "end", texts[8].upper(), None, "", " \n", " ", "a  b", text(9000), "x <|endoftext|> y"]
    sources = ["web", "books", None, "Code", "web"]
    ids = rng.sample(range(10_000), len(texts))
    return [{"doc_id": i, "text": t, "lang": "en", "source": sources[n % 5], "n_chars": len(t or "")} for n, (i, t) in enumerate(zip(ids, texts))]


@pytest.fixture(scope="module")
def docs():
    return made_up_documents()


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rng = random.Random(4)
    vectors = [[rng.gauss(0, 1 + i % 3) for _ in range(12)] for i in range(400)]
    vectors[10] = vectors[50]
    vectors[30], vectors[100], vectors[31] = None, [*vectors[0][:11], math.nan], [None, *vectors[0][1:]]
    labels = [{"doc_id": d["doc_id"], "quality": 1, "toxic": int("idiot" in (d["text"] or ""))} for d in docs]
    tables = {
        "documents": pa.Table.from_pylist(docs),
        "labels": pa.Table.from_pylist(labels),
        "embeddings": pa.table({"vec_id": range(400), "embedding": pa.array(vectors, pa.list_(pa.float32()))}),
    }
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def types(df):
    return dict(df.dtypes)


def words_of(text):
    return (text or "").translate(str.maketrans(SPACES, " " * 6)).split(" ")


def test_exact_duplicates(spark, folder, docs):
    df = exact_dedup.exact_duplicates(spark, folder)
    assert types(df).items() >= {"doc_id": "bigint", "keep_id": "bigint", "group_size": "bigint", "kept": "boolean", "text_sha256": "string"}.items()
    groups = defaultdict(list)
    for d in docs:
        groups[d["text"] or ""].append(d["doc_id"])
    want = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    got = df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(got) == len(docs) and set(map(tuple, got)) == want


def test_near_duplicates(spark, folder, docs):
    df = near_dedup.near_duplicates(spark, folder)
    assert types(df).items() >= {"doc_id": "bigint", "fingerprint": "string", "component_id": "bigint"}.items()
    lower = {c: c + 32 for c in range(65, 91)}
    prints = {}
    for d in docs:
        words = [w.translate(lower) for w in words_of(d["text"]) if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[d["doc_id"]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            least = min(component[b] for b, y in prints.items() if (x ^ y).bit_count() <= 2)
            changed |= least < component[a]
            component[a] = min(component[a], least)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in df.collect()}
    assert got == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}


def test_packed_documents(spark, folder, docs):
    df = packing.packed_documents(spark, folder)
    assert types(df).items() >= {
        "doc_id": "bigint", "piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint", "sequence_id": "bigint", "offset": "bigint",
    }.items()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {d["doc_id"]: [*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 2] for d in docs}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in df.collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == ids.keys()
    for doc, rows in pieces.items():
        at = 0
        for n, r in enumerate(sorted(rows, key=lambda r: r["piece"])):
            part = ids[doc][at : at + r["length"]]
            assert (r["piece"], r["start"], r["ids_crc32"]) == (n, at, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part)))
            assert r["length"] == 1024 or n == 0
            at += r["length"]
        assert at == len(ids[doc]) and len(rows) == -(-at // 1024)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024
    fewest = -(-sum(map(len, ids.values())) // 1024)
    assert len(sequences) <= fewest + 2


def test_sharded_documents(spark, folder, docs):
    df = sharding.sharded_documents(spark, folder)
    assert types(df).items() >= {
        "doc_id": "bigint", "size": "bigint", "text_crc32": "bigint", "law": "string", "shard": "int", "slot": "bigint", "grown_shard": "int",
    }.items()
    rows = {r["doc_id"]: r for r in df.collect()}
    assert len(rows) == len(docs)
    slots = defaultdict(list)
    for d in docs:
        r, data = rows[d["doc_id"]], (d["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert 0 <= r["shard"] < 8 and r["grown_shard"] in (r["shard"], 8)
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_nearest_embeddings(spark, folder):
    df = top_products.nearest_embeddings(spark, folder)
    assert types(df).items() >= {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "bigint"}.items()
    table = pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
    usable = {
        r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]]
        for r in table if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])
    }
    want = set()
    for q in (i for i in usable if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in df.collect()} == want


def test_toxicity_scores(spark, folder, docs):
    df = toxicity.toxicity_scores(spark, folder)
    assert types(df).items() >= {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}.items()
    rows = df.collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(d["doc_id"] for d in docs)
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)


def test_mixed_documents(spark, folder, docs):
    df = mixing.mixed_documents(spark, folder)
    assert types(df).items() >= {"doc_id": "bigint", "size": "bigint", "source_size": "bigint", "target": "double", "taken": "bigint"}.items()
    rows = {r["doc_id"]: r for r in df.collect()}
    sizes = {d["doc_id"]: sum(map(bool, words_of(d["text"]))) for d in docs}
    assert {i: r["size"] for i, r in rows.items()} == sizes
    totals = Counter()
    for d in docs:
        totals[d["source"]] += sizes[d["doc_id"]]
    assert all(rows[d["doc_id"]]["source_size"] == totals[d["source"]] for d in docs)
    assert sum({d["source"]: rows[d["doc_id"]]["target"] for d in docs}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(r["taken"] <= 2 * r["size"] for r in rows.values())


def test_benchmark_matches_have_their_types(spark, folder, docs):
    pq.write_table(pa.table({"item_id": pa.array([5, 6], pa.int64()), "text": ["alpha w1 w2", None]}), f"{folder}/benchmark.parquet")
    df = ranked_search.benchmark_matches(spark, folder)
    assert types(df).items() >= {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"}.items()
    rows = sorted(df.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, 21)) and {r["item_id"] for r in rows} == {5}
    assert [(-r["score"], r["doc_id"]) for r in rows] == sorted((-r["score"], r["doc_id"]) for r in rows)
