"""Write a corpus as token records in a keyed random order, ready for sequential reading.

The tokens of all documents, in the order of their files and rows, are cut into records of
a fixed number of tokens.  A keyed Feistel permutation of the record numbers, which walks on
along its cycle while it lands outside their range, gives each record its global slot.  The
slots are cut into equal ranges, one per shard; each shard is one file of records of equal
size in order.  Record ``n`` of a shard thus starts at byte ``n * stride``, so training can
read on from any step.  The order depends on the files and the key only, not on the cluster.

The texts are read and encoded once; their ids are stored, since slots need the number of all
records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.llm.tables import python_workers_find_package, read
from relform.llm.tokens import END_OF_TEXT, default_vocabulary, encoder
from relform.llm.words import in_parts
from relform.sources.work import materialize, new_location

RECORD_TOKENS = 1024
SHARD_RECORDS = 8192
"""Records of a shard, about 17 MB."""
KEY = 20_240_229
"""Another key gives another order."""

_ROUNDS = 6


def record_type(tokens: int = RECORD_TOKENS, id_bytes: int = 2) -> np.dtype:
    """One record: the document its first token is from, the tokens of that document before it,
    the tokens of ``id_bytes`` (2 or 4) each, and a line end."""
    return np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("ids", f"<u{id_bytes}", (tokens,)), ("end", "S1")])


def _mix(half: np.ndarray, salt: int, mask: np.uint64) -> np.ndarray:
    x = half + np.uint64(salt)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) & mask


def places(tickets: np.ndarray, key: int, end: int) -> np.ndarray:
    """Numbers below ``end`` (at most 2**62), each mapped to another one of them.

    Two halves just wide enough for ``end`` keep the walks short.
    """
    bits = np.uint64((int(end - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << int(bits)) - 1)
    salts = np.random.SeedSequence(key).generate_state(_ROUNDS, np.uint64).tolist()
    out = tickets.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> bits, out[walking] & mask
        for salt in salts:
            left, right = right, left ^ _mix(right, salt, mask)
        out[walking] = left << bits | right
        walking = out >= end
    return out.astype(np.int64)


def stored_tokens(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    vocabulary: str | None = None, end_id: int = END_OF_TEXT, id_bytes: int = 2,
) -> DataFrame:
    """The token ids of ``docs``, which must be read straight from Parquet files, as a stored table.

    Each row holds the ids of some texts in a row, each followed by ``end_id``, with ``first``, the
    number of tokens before them in the whole corpus.  The corpus is in order of file names and
    rows, however Spark splits the files.  ``lengths`` and ``doc_ids`` describe its texts.  NULL
    texts count as empty, a NULL id is written as -1.  The job fails if an id does not fit
    ``id_bytes``; vocabularies of more than 65,536 entries need 4.
    """
    path, spark = vocabulary or default_vocabulary(), docs.sparkSession
    schema = pa.schema([
        ("file", pa.string()), ("run", pa.int64()), ("before", pa.int64()), ("tokens", pa.int64()),
        ("doc_ids", pa.binary()), ("lengths", pa.binary()), ("ids", pa.binary()),
    ])
    python_workers_find_package(spark)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A run is a stretch of rows that follow each other in one file.
        file, run, following, before = None, 0, -1, 0
        for batch in batches:
            rows = batch.column("row").to_numpy()
            files = batch.column("file").dictionary_encode()
            breaks = np.flatnonzero((np.diff(rows) != 1) | (np.diff(files.indices.to_numpy()) != 0)) + 1
            edges = [0, *breaks.tolist(), len(rows)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                name = batch.column("file")[start].as_py()
                if name != file or rows[start] != following:
                    file, run, before = name, int(rows[start]), 0
                following = rows[end - 1] + 1
                at = start
                for texts in in_parts(batch.column("text").slice(start, end - start)):
                    coded = [np.append(np.frombuffer(t.as_buffer(), "<u4"), end_id) for t in encoder(path).encode_batch(texts)]
                    ids = np.concatenate(coded)
                    if int(ids.max()) >> (8 * id_bytes):
                        raise ValueError(f"token id {ids.max()} does not fit {id_bytes} bytes")
                    doc_ids = batch.column("id").slice(at, len(texts)).fill_null(-1).to_numpy(zero_copy_only=False)
                    lengths = np.array([len(c) for c in coded], "<i8")
                    cells = file, run, before, len(ids), doc_ids.astype("<i8").tobytes(), lengths.tobytes(), ids.astype(f"<u{id_bytes}").tobytes()
                    yield pa.record_batch([pa.array([c], f.type) for c, f in zip(cells, schema)], schema=schema)
                    at, before = at + len(texts), before + len(ids)

    texts = docs.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
        F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"),
    )
    out = new_location(spark, "tokens")
    encoded = texts.mapInArrow(encode, "file string, run long, before long, tokens long, doc_ids binary, lengths binary, ids binary")
    encoded.write.option("compression", "zstd").parquet(out)
    stored = spark.read.parquet(out)
    # One row for each stretch of a file that a task read.
    earlier = Window.orderBy("file", "run").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored.groupBy("file", "run").agg(F.sum("tokens").alias("tokens"))
    starts = materialize(runs.select("file", "run", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start")), "runs")
    return stored.join(starts, ["file", "run"]).select((F.col("start") + F.col("before")).alias("first"), "tokens", "doc_ids", "lengths", "ids")


def record_count(stored: DataFrame, tokens: int = RECORD_TOKENS) -> int:
    """How many records of ``tokens`` ids the corpus of :func:`stored_tokens` fills."""
    return -(-(stored.agg(F.sum("tokens")).first()[0] or 0) // tokens)


def training_records(
    stored: DataFrame, count: int, key: int, tokens: int = RECORD_TOKENS, end_id: int = END_OF_TEXT, id_bytes: int = 2
) -> DataFrame:
    """``slot`` and ``record`` (bytes) for the corpus of :func:`stored_tokens`, cut every ``tokens``
    ids into ``count`` records.

    Record n has the slot that the permutation of all record numbers gives n.  The last record is
    filled up with ``end_id``.
    """
    schema = pa.schema([("slot", pa.int64()), ("at", pa.int32()), ("head", pa.binary()), ("ids", pa.binary())])

    def cut(whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, doc_ids, lengths, ids in zip(*(batch.column(c) for c in ("first", "doc_ids", "lengths", "ids"))):
                    ids, first = ids.as_buffer(), first.as_py()
                    size = len(ids) // id_bytes
                    edges = np.unique(np.r_[0, np.arange(-first % tokens, size, tokens), size])
                    begin, length = edges[:-1], np.diff(edges)
                    chosen = (length == tokens) == whole
                    begin, length = begin[chosen], length[chosen]
                    ends = np.cumsum(np.frombuffer(lengths.as_buffer(), "<i8"))
                    doc = np.searchsorted(ends, begin, "right")
                    head = np.empty((len(begin), 2), "<i8")
                    head[:, 0] = np.frombuffer(doc_ids.as_buffer(), "<i8")[doc]
                    head[:, 1] = begin - np.r_[0, ends][doc]
                    yield pa.record_batch([
                        pa.array(places((first + begin) // tokens, key, count)), pa.array((first + begin) % tokens, pa.int32()),
                        pa.array([h.tobytes() for h in head], pa.binary()),
                        pa.array([ids[b * id_bytes : (b + n) * id_bytes].to_pybytes() for b, n in zip(begin.tolist(), length.tolist())], pa.binary()),
                    ], schema=schema)

        return records

    python_workers_find_package(stored.sparkSession)
    columns = "slot long, at int, head binary, ids binary"
    source = stored.select("first", "doc_ids", "lengths", "ids")
    # Records that lie in several stored rows are put together; few do, as a row has about 1 MB of text.
    parts = source.mapInArrow(cut(False), columns).groupBy("slot").agg(F.sort_array(F.collect_list(F.struct("at", "head", "ids"))).alias("parts"))
    filling = F.lit(int(end_id).to_bytes(id_bytes, "little"))
    joined = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    pieced = parts.select("slot", F.col("parts")[0]["head"].alias("head"), F.rpad(joined, tokens * id_bytes, filling).alias("ids"))
    both = source.mapInArrow(cut(True), columns).select("slot", "head", "ids").unionByName(pieced)
    return both.select("slot", F.concat("head", "ids").alias("record"))


def write_shards(records: DataFrame, count: int, folder: str, size: int = SHARD_RECORDS) -> None:
    """The ``count`` records as files of ``size`` records in order for each shard, below ``folder/shard=N``.

    Spark's text writer, which works on any file system the cluster uses, ends each record with
    a line end; records are found by their size, never by line.
    """
    sharded = records.withColumn("shard", F.expr(f"cast(slot div {size} as int)"))
    ordered = sharded.repartitionById(count // size + 1, F.col("shard")).sortWithinPartitions("shard", "slot")
    ordered.select(F.col("record").cast("string").alias("value"), "shard").write.partitionBy("shard").text(folder)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """The shards' files; without any record there are none, and no folder that names a shard."""
    files = spark.read.format("binaryFile").load(folder)
    return files if "shard" in files.columns else files.withColumn("shard", F.lit(None).cast("int"))


def read_shards(
    spark: SparkSession, folder: str, tokens: int = RECORD_TOKENS, id_bytes: int = 2, shards: Sequence[int] | None = None
) -> DataFrame:
    """``shard``, ``position``, ``doc_id``, ``start`` and ``ids`` (four little-endian bytes an
    id) of every record in ``folder``, or in some of its ``shards`` only."""
    kind = record_type(tokens, id_bytes)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                found = np.frombuffer(content.as_buffer(), kind)
                for i in range(0, len(found), 1024):
                    part = found[i : i + 1024]
                    yield pa.RecordBatch.from_pydict({
                        "shard": pa.array([shard] * len(part), pa.int32()), "position": np.arange(i, i + len(part)),
                        "doc_id": part["doc_id"].copy(), "start": part["start"].copy(),
                        "ids": pa.array([r.astype("<u4").tobytes() for r in part["ids"]], pa.binary()),
                    })

    files = _files(spark, folder)
    if shards is not None:
        files = files.where(F.col("shard").isin(list(shards)))
    return files.select("shard", "content").mapInArrow(parse, "shard int, position long, doc_id long, start long, ids binary")


def first_slots(spark: SparkSession, folder: str, tokens: int = RECORD_TOKENS, id_bytes: int = 2) -> DataFrame:
    """``shard``, its ``first`` global slot and its ``records``; only file sizes are read for it."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = _files(spark, folder).select("shard", F.expr(f"length div {record_type(tokens, id_bytes).itemsize}").alias("records"))
    return sizes.select("shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("first"), "records")


def with_slots(records: DataFrame, folder: str, tokens: int = RECORD_TOKENS, id_bytes: int = 2) -> DataFrame:
    """Records of ``folder`` with their global ``slot``."""
    first = first_slots(records.sparkSession, folder, tokens, id_bytes).drop("records")
    return records.join(first, "shard").select((F.col("first") + F.col("position")).alias("slot"), *records.columns)


def read_from(
    spark: SparkSession, folder: str, slot: int, count: int, tokens: int = RECORD_TOKENS, id_bytes: int = 2
) -> DataFrame:
    """``count`` records in training order from ``slot`` on, to go on with a training that stopped.

    Only the shards that hold them are read.
    """
    end = slot + count
    within = (F.col("first") < end) & (F.col("first") + F.col("records") > slot)
    shards = [r["shard"] for r in first_slots(spark, folder, tokens, id_bytes).where(within).collect()]
    records = with_slots(read_shards(spark, folder, tokens, id_bytes, shards), folder, tokens, id_bytes)
    return records.where(F.col("slot").between(slot, end - 1)).orderBy("slot")


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shards in training order and list every record as read back."""
    stored = stored_tokens(read(spark, folder, "documents"))
    count, out = record_count(stored), new_location(spark, "training-shards")
    write_shards(training_records(stored, count, KEY), count, out)
    written = read_shards(spark, out).select("shard", "position", "doc_id", "start", F.crc32("ids").alias("ids_crc32"))
    return with_slots(written, out)
