"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def python_workers_find_package(spark: SparkSession) -> None:
    """Let the session's Python workers import this package from where the driver did.

    It only extends their module path; on a cluster the package is installed, or lies in
    a folder that all machines share.
    """
    import relform

    folder = os.path.dirname(os.path.dirname(os.path.abspath(relform.__file__)))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if folder not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, folder]))


def carried(docs: DataFrame, columns: Sequence[str | Column] | None) -> Column:
    """The columns to hand through an operator, as one struct, so that their names cannot
    clash with the operator's own."""
    return F.struct(*(columns if columns is not None else [F.col(f"`{c}`") for c in docs.columns]))


def unpack(df: DataFrame, struct: str, added: dict[str, Column]) -> DataFrame:
    """The struct's fields followed by ``added``; an added column replaces a field of its name."""
    new = {name.lower() for name in added}
    fields = [f for f in df.schema[struct].dataType.fieldNames() if f.lower() not in new]
    return df.select(*(F.col(struct)[f].alias(f) for f in fields), *(c.alias(n) for n, c in added.items()))
