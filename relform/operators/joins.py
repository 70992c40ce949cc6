"""Joins whose strategy depends on a measured size, not on a guess.

Joins here are left to Spark: a side is broadcast only when its measured size
(the Parquet files it reads, or under adaptive execution the shuffle output it
produced) is below ``spark.sql.autoBroadcastJoinThreshold``; otherwise both sides
shuffle on the key.  Spark's size estimates for aggregates and filters never fall
below their input, so the bound holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a fact-sized frame with a dimension, leaving the strategy to Spark's
    measured sizes (broadcast below the threshold, shuffle join above it)."""
    return big.join(small, on, how)


def lookup_key(df: DataFrame, dictionary: DataFrame, text: str, value: str, id_col: str, out: str) -> DataFrame:
    """Add ``out``, the dictionary id (``id_col``) of the text in ``df[text]``.

    An inner equi-join on exact text: rows whose text is NULL or absent from the
    dictionary drop out, and the dictionary's NULL rows never match.
    """
    ids = dictionary.where(F.col(value).isNotNull()).select(F.col(value).alias(text), F.col(id_col).alias(out))
    return join_dimension(df, ids, text, "inner")
