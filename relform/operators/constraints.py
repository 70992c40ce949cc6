"""Primary, unique and foreign keys as queries that return the violating rows.

Parquet tables cannot enforce constraints, so a job audits them before publishing
and stops when any audit returns rows.  Every audit aggregates before it joins: the
reference values of a child table are first reduced to one row per value (a
map-side partial aggregate, so a key holding a third of all rows costs no more than
any other), and only those values meet the parent keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relform.functions.scalars import not_null_all, render
from relform.operators.joins import join_dimension


class ConstraintViolation(RuntimeError):
    """Raised when an audit finds rows that break a key."""


def primary_key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or held by more than one row.

    Columns: table_name, key_value, problem ('null' or 'repeated'), row_count.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("long").alias("key_value"),
        F.when(F.col(key).isNull(), F.lit("null")).otherwise(F.lit("repeated")).alias("problem"),
        F.col("row_count").cast("long"),
    )


def unique_violations(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Key tuples held by two or more rows; rows with a NULL key part are exempt.

    Columns: table_name, key_text (parts joined by '|'), row_count.
    """
    keys = list(keys)
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = df.where(not_null_all(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.concat_ws("|", *[render(F.col(k), types[k]) for k in keys]).alias("key_text"),
        F.col("row_count").cast("long"),
    )


def missing_references(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL values of ``child.column`` without a parent, with how many child rows
    hold each.  Columns: ``column``, lines."""
    refs = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("lines"))
    keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    return refs.join(keys, column, "left_anti")


def foreign_key_violations(
    child: DataFrame,
    column: str,
    child_key: str,
    parent: DataFrame,
    parent_key: str,
    ref_name: str,
) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row.

    Columns: ref_column, child_key, missing.  NULL references never violate.  The
    unmatched values are found on the aggregated references and then joined back to
    the child rows; Spark broadcasts them when their measured size is small.
    """
    missing = missing_references(child, column, parent, parent_key).select(column)
    rows = join_dimension(child.select(child_key, column), missing, column, "left_semi")
    return rows.select(
        F.lit(ref_name).alias("ref_column"),
        F.col(child_key).cast("long").alias("child_key"),
        F.col(column).cast("long").alias("missing"),
    )


def _stacked(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, frames)


def count_primary_keys(keys: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per constraint name, the rows that break its primary key (NULL keys and every row of
    a repeated key) and the table's row count: constraint_name, violations, rows.

    ``keys`` maps a name to a table and its whole-number key.  All tables are counted in
    one aggregation; a table without rows is absent from the result.
    """
    rows = _stacked(
        df.select(F.lit(name).alias("constraint_name"), F.col(key).cast("long").alias("key"))
        for name, (df, key) in keys.items()
    )
    counts = rows.groupBy("constraint_name", "key").agg(F.count(F.lit(1)).alias("n"))
    bad = F.col("key").isNull() | (F.col("n") > 1)
    return counts.groupBy("constraint_name").agg(
        F.sum(F.when(bad, F.col("n"))).alias("violations"), F.sum("n").alias("rows")
    )


def count_unique(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    v = unique_violations(df, keys, name)
    return v.agg(F.sum("row_count").alias("violations")).select(F.lit(name).alias("constraint_name"), "violations")


def count_foreign_keys(
    references: Mapping[str, tuple[DataFrame, str, str]], parents: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Per constraint name, the rows whose non-NULL reference has no parent row:
    constraint_name, violations.

    ``references`` maps a name to a child table, its column and the name of the parent in
    ``parents``, which maps a name to a table and its whole-number key.  All references are
    reduced to distinct values and meet all parent keys in one anti join.
    """
    held = _stacked(
        df.select(F.lit(name).alias("constraint_name"), F.lit(parent).alias("parent"), F.col(column).cast("long").alias("key"))
        for name, (df, column, parent) in references.items()
    )
    held = held.where(F.col("key").isNotNull()).groupBy("constraint_name", "parent", "key").agg(F.count(F.lit(1)).alias("n"))
    keys = _stacked(
        df.select(F.lit(parent).alias("parent"), F.col(key).cast("long").alias("key")) for parent, (df, key) in parents.items()
    )
    return held.join(keys, ["parent", "key"], "left_anti").groupBy("constraint_name").agg(F.sum("n").alias("violations"))
