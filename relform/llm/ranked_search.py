"""Find the documents that fit each of a set of items best, by the words they share.

The search runs in reverse: the items are few and the documents are many, so the inverted
index lists, for every term, the items that hold it.  The index is broadcast and each
document's term counts stream through it once.  Every task keeps a bounded heap of the best
documents for each item; the heaps of all tasks are merged at the end.

A term weighs more the fewer documents hold it, and counts for less the more often it already
occurred in a document and the longer the document is (BM25 in whole numbers, so that results
do not depend on the order of additions).
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.llm.tables import python_workers_find_package, read
from relform.llm.words import gather, in_parts
from relform.sources.work import materialize

BEST = 20

ITEMS_AT_ONCE = 10_000
"""About as many items share one index, which bounds what is broadcast; more items are
searched for in several passes."""

_MATCHES_AT_ONCE = 1 << 20
"""Pairs of a document's term and an item's term that are scored at a time."""

_LAST_ID = (1 << 63) - 1

_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
"""UTF-8 bytes with ASCII capitals in lower case and all other ASCII but digits and letters as spaces."""


def split_terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and any other characters above ASCII."""
    return text.translate(_TERM_BYTES).split()


@dataclass
class ItemIndex:
    """Term ``t`` is in the items ``item[start[t]:start[t + 1]]``, ``times`` each."""

    ids: list[int | None]
    terms: dict[bytes, int]
    start: np.ndarray
    item: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int | None, str]]) -> "ItemIndex":
        held: dict[bytes, list[tuple[int, int]]] = {}
        for i, (_, text) in enumerate(items):
            for term, times in Counter(split_terms(text.encode())).items():
                held.setdefault(term, []).append((i, times))
        postings = np.array([p for found in held.values() for p in found], np.int64).reshape(-1, 2)
        start = np.append(0, np.cumsum([len(found) for found in held.values()])).astype(np.int64)
        return cls([i for i, _ in items], {t: n for n, t in enumerate(held)}, start, postings[:, 0], postings[:, 1])


def _term_counts(docs: DataFrame, index, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``size`` (terms of the whole text) and, for the terms in the index, ``terms`` and ``times``."""
    schema = pa.schema([("id", pa.int64()), ("size", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value.terms
        for batch in batches:
            at = 0
            for part in in_parts(batch.column("text")):
                split = [split_terms(t) for t in part.cast(pa.binary()).to_pylist()]
                size = np.array([len(terms) for terms in split])
                term = np.fromiter(map(known.get, chain.from_iterable(split), repeat(-1)), np.int64, size.sum())
                held = np.repeat(np.arange(len(split)) * max(1, len(known)), size)[term >= 0] + term[term >= 0]
                found, times = np.unique(held, return_counts=True)
                start = pa.array(np.searchsorted(found, np.arange(len(split) + 1) * max(1, len(known))), pa.int32())
                lists = (pa.ListArray.from_arrays(start, pa.array(x, pa.int32())) for x in (found % max(1, len(known)), times))
                yield pa.record_batch([batch.column("id").slice(at, len(split)), pa.array(size, pa.int64()), *lists], schema=schema)
                at += len(split)

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return texts.mapInArrow(count, "id long, size long, terms array<int>, times array<int>")


def _heaps(counts: DataFrame, index, weight: np.ndarray, documents: int, all_terms: int, best: int) -> DataFrame:
    """``item_id``, ``doc`` and ``score`` of each task's best documents for every item."""
    schema = pa.schema([("item_id", pa.int64()), ("doc", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: ItemIndex = index.value
        items, lists = len(held.ids), np.diff(held.start)
        heaps: list[list[tuple[int, int]]] = [[] for _ in held.ids]
        least = np.ones(items)

        def add(ids: np.ndarray, doc: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
            """Score documents against all items and let the best ones into the heaps."""
            cell = np.repeat(doc, lists[term]) * items + gather(held.item, held.start, term)
            gain = np.repeat(value, lists[term]) * gather(held.times, held.start, term)
            score = np.bincount(cell, gain, len(ids) * items).reshape(-1, items)
            for d, i in zip(*(x.tolist() for x in np.nonzero(score >= least))):
                entry, heap = (int(score[d, i]), -int(ids[d])), heaps[i]
                if len(heap) < best:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
                if len(heap) == best:
                    least[i] = heap[0][0]

        for batch in batches:
            ids = batch.column("id").fill_null(_LAST_ID).to_numpy()
            terms, times = (batch.column(c) for c in ("terms", "times"))
            start = terms.offsets.to_numpy() - terms.offsets[0].as_py()
            term, tf = (x.flatten().to_numpy().astype(np.int64) for x in (terms, times))
            doc = np.repeat(np.arange(len(ids)), np.diff(start))
            length = 75 + 25 * batch.column("size").to_numpy() * documents // max(1, all_terms)
            value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[doc]))
            # Documents are scored a few at a time: by their matches, and by the scores they need room for.
            room = np.add.reduceat(np.append(lists[term], 0), start[:-1]) * (np.diff(start) > 0) + items
            cuts = np.flatnonzero(np.diff(np.cumsum(room) // _MATCHES_AT_ONCE)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
                x, y = start[a], start[b]
                add(ids[a:b], doc[x:y] - a, term[x:y], value[x:y])
        found = [(i, -doc, score) for i, heap in zip(held.ids, heaps) for score, doc in heap]
        yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)] or [pa.array([], pa.int64())] * 3, schema=schema)

    return counts.mapInArrow(search, "item_id long, doc long, score long")


def _search(items: DataFrame, docs: DataFrame, best: int, id_column: str, text_column: str) -> DataFrame:
    """The search for one block of items: their ids and texts fit the driver."""
    spark = docs.sparkSession
    index = ItemIndex.of([(r["item"], r["text"]) for r in items.collect()])
    shared = spark.sparkContext.broadcast(index)
    counts = materialize(_term_counts(docs, shared, id_column, text_column), "term-counts")
    documents, all_terms = counts.where("size > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    weight = np.zeros(len(index.terms), np.int64)
    for term, holding in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    merged = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc")
    ranked = _heaps(counts, shared, weight, documents, all_terms, best).withColumn("rank", F.row_number().over(merged))
    return ranked.where(F.col("rank") <= best).select("item_id", "rank", F.nullif("doc", F.lit(_LAST_ID)).alias("doc_id"), "score")


def search_documents(
    items: DataFrame, docs: DataFrame, best: int = BEST, item_id: str = "item_id", item_text: str = "text",
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The ``best`` documents for every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Documents that share no term with an item are not listed for it.  Equal scores are ranked by
    ascending id, documents without an id last.  Rows with the same item id are one item with
    the terms of all its different texts.  NULL and empty texts have no terms; without items or
    documents the result is empty.  Ids are whole numbers.
    """
    python_workers_find_package(docs.sparkSession)
    text = F.array_join(F.sort_array(F.collect_set(item_text)), "\n").alias("text")
    items = materialize(items.groupBy(F.col(item_id).cast("long").alias("item")).agg(text), "search-items")
    blocks = math.ceil(items.count() / ITEMS_AT_ONCE)
    if not blocks:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    found = [_search(items.where(block == b), docs, best, id_column, text_column) for b in range(blocks)]
    return reduce(DataFrame.unionAll, found)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents closest to each benchmark item, to find where the corpus covers it."""
    return search_documents(read(spark, folder, "benchmark"), read(spark, folder, "documents").select("doc_id", "text"))
