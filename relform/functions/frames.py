"""Frame-level helpers: pick and rename columns, turn NaN into NULL, coerce to a schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relform.functions.scalars import nan_to_null


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick the columns named by the keys of ``mapping`` and rename them to its values."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def normalize_missing(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """NaN becomes NULL in the float columns (all of them unless ``columns`` is given);
    every other value, infinities included, is unchanged."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    targets = floats if columns is None else set(columns)
    return df.select(
        *[
            nan_to_null(F.col(c).cast("double")).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly the fields of ``schema``, in its order and types.

    Under ANSI mode (Spark's default) a value that does not fit its type fails the
    job instead of becoming NULL.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
