"""Near-duplicate documents: SimHash fingerprints linked through covering-code anchors.

Two documents are linked when their 64-bit fingerprints differ in few bits.  Comparing all
pairs is avoided with anchor points.  A fingerprint is read as two halves; if the whole
differs in at most ``d`` bits, one half differs in at most ``d // 2``.  The anchors of a half
are the codewords of the 31-bit Hamming code, which covers the space with radius 1: every
half has exactly one anchor within one bit, its home.  Each fingerprint is also copied to
every anchor within ``1 + d // 2`` bits, which includes the home of every fingerprint that
close.  So each linked pair meets at an anchor, where the exact bit distance decides.

Only distinct fingerprints take part, so that thousands of copies count once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm.tables import carried, python_workers_find_package, read, unpack
from relform.operators.components import connected_components
from relform.sources.work import materialize

SEED = 42
CODE_BITS = 31
"""Length of the Hamming code; 2**5 - 1, so a syndrome has 5 bits."""

_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and each shingle
    of ``shingle_words`` words counts as often as it occurs.  A bit is set where more than
    half of the shingles' XXH64 values have it.  Fewer words form one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    first, last = (ends - lengths)[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(first), _SHINGLES_AT_ONCE):
        part = slice(i, i + _SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first[part], last[part])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_buffer().to_pybytes(), shingle_words) for t in texts.cast(pa.large_binary())), pa.int64())

    return simhash(F.coalesce(text, F.lit("")))


def _syndrome(half: Column) -> Column:
    """The positions (1 to 31) of the set bits, combined by exclusive or."""
    masks = [sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> j & 1) for j in range(5)]
    return sum(((F.bit_count(half.bitwiseAND(F.lit(m))) % 2) * (1 << j) for j, m in enumerate(masks)), F.lit(0))


def _flips(spark: SparkSession, bits: int) -> DataFrame:
    """Every pattern of up to ``bits`` flipped bits with its syndrome: a table whose size
    depends on ``bits`` alone (497 rows for 2 bits)."""
    rows = []
    for n in range(bits + 1):
        for positions in combinations(range(1, CODE_BITS + 1), n):
            syndrome = 0
            for p in positions:
                syndrome ^= p
            rows.append((syndrome, sum(1 << (p - 1) for p in positions)))
    return spark.createDataFrame(rows, "syndrome int, flip long")


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct longs in ``prints.print`` that differ in at most
    ``max_bits`` bits."""
    low = F.lit((1 << CODE_BITS) - 1)
    halves = prints.select("print", F.posexplode(F.array(
        F.col("print").bitwiseAND(low), F.shiftrightunsigned("print", 32).bitwiseAND(low)
    )).alias("half", "bits")).withColumn("syndrome", _syndrome(F.col("bits")).cast("int"))
    flip_home = F.when(F.col("syndrome") == 0, F.lit(0).cast("long")).otherwise(F.expr("shiftleft(1L, syndrome - 1)"))
    home = halves.select(F.col("print").alias("x"), "half", F.col("bits").bitwiseXOR(flip_home).alias("anchor"))
    near = halves.join(F.broadcast(_flips(prints.sparkSession, 1 + max_bits // 2)), "syndrome").select(
        F.col("print").alias("y"), "half", F.col("bits").bitwiseXOR(F.col("flip")).alias("anchor")
    )
    close = (F.col("x") != F.col("y")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits)
    met = home.join(near, (home["half"] == near["half"]) & (home["anchor"] == near["anchor"]) & close)
    return met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
    carry: Sequence[str | Column] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: ``carry`` (default: all its columns) with ``fingerprint``
    (long), ``component_id`` and ``kept``.

    Fingerprints that differ in at most ``max_bits`` bits are linked; ``component_id`` is the
    smallest id reachable over links, and exactly one row of each component, one with that
    id, has ``kept`` set.  A NULL text counts as empty; documents without words have
    fingerprint 0 and are linked like any others.  NULL ids come last.  An input column named
    like a result column is replaced.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    python_workers_find_package(spark)
    marked = materialize(docs.select(
        carried(docs, carry).alias("doc"),
        F.col(id_column).cast("long").alias("id"),
        fingerprints(F.col(text_column), shingle_words).alias("print"),
        F.monotonically_increasing_id().alias("row"),
    ), "fingerprints")
    first = [F.min("id").alias("id"), F.min_by("row", F.coalesce("id", F.lit((1 << 63) - 1))).alias("row")]
    distinct = materialize(marked.groupBy("print").agg(*first), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(linked.withColumnRenamed("node", "print"), "print", "left")
    rooted = materialize(rooted.withColumn("root", F.coalesce("root", "print")), "fingerprint-roots")
    chosen = materialize(rooted.groupBy("root").agg(*first), "component-heads").withColumnsRenamed({"id": "component", "row": "keep_row"})
    members = materialize(rooted.select("print", "root").join(chosen, "root").drop("root"), "fingerprint-components")
    return unpack(marked.join(members, "print"), "doc", {
        "fingerprint": F.col("print"), "component_id": F.col("component"), "kept": F.col("row") == F.col("keep_row"),
    })


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (hexadecimal) and the component of near copies it is in."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_near_duplicates(docs, carry=["doc_id"])
    printed = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return found.select("doc_id", printed, "component_id")
