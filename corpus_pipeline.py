"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents its predecessor kept and the folder
that holds the other tables.  Its result is written as Parquet and read again by the next
stage, so a lost executor never sends the run back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm import exact_dedup, near_dedup, packing, pii, tokens, toxicity
from relform.llm.tables import read
from relform.sources.work import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier does not reject."""
    model = toxicity.fit_on_folder(spark, sf_dir, docs)
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    found = exact_dedup.find_exact_duplicates(docs, carry=[F.struct(*others).alias("document")])
    return found.where("kept").select("document.*", "text").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    found = near_dedup.find_near_duplicates(docs, shingle_words=3, max_bits=2, carry=[F.struct("*").alias("document")])
    return found.where("kept").select("document.*")


def replace_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put linked pseudonyms in place of personal numbers, dates and addresses."""
    return pii.pseudonymize(docs, pii.secret_key(), count_column=None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024 tokens."""
    return packing.pack_pieces(tokens.token_pieces(docs, packing.SEQUENCE_TOKENS))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("personal values", replace_personal_values),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
