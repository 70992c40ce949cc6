"""Put records into weighted shards that hardly change when a shard is added.

Rendezvous hashing: every shard draws a number for a record from the record's key, and the
record goes to the shard with the best draw.  A new shard only ever wins records for itself;
no record moves between the old ones.  A record's shard depends on its key and the shards
alone, not on other records or on how the data is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.llm.tables import read
from relform.sources.work import materialize

SHARDS = 8


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of a record; a shard gets records in proportion to its weight.

    Records with a NULL key share one shard.  A number hashes by its type: cast whole numbers to
    long, so that they keep their shard if a table stores them in fewer bytes.
    """

    def draw(shard: int, weight: float) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.ln(even) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*(draw(s, w) for s, w in enumerate(weights))))["shard"]


def with_slots(rows: DataFrame, shard_column: str = "shard") -> DataFrame:
    """``rows`` with ``slot``: the row's place in its shard, from 0 without gaps.

    Rows are numbered within the part of the data they were read in, and the parts' counts
    are added up, so no task sees a whole shard.
    """
    columns = rows.columns
    parts = materialize(rows.select(
        F.struct("*").alias("row"), F.col(shard_column).alias("shard"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("nth"),
    ), "shard-rows")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = materialize(counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "shard-counts")
    nth = F.row_number().over(Window.partitionBy("shard", "part").orderBy("nth")) - 1
    numbered = parts.withColumn("nth", nth).join(before, ["shard", "part"])
    return numbered.select(*(F.col("row")[c].alias(c) for c in columns), (F.col("before") + F.col("nth")).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of eight, its place there, and its shard if there were nine."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read(spark, folder, "documents").select(
        "doc_id",
        (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id").cast("long"), [1] * SHARDS).alias("shard"),
        shard_of(F.col("doc_id").cast("long"), [1] * (SHARDS + 1)).alias("grown_shard"),
    )
    return with_slots(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
