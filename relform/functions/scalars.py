"""Column expressions that turn raw feed values into values the model can store.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation.  Values that cannot be stored raise an error naming the column and value
instead of being silently dropped or wrapped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relform.schema import MONEY

# Bounds that a double must respect to become a 64-bit or 32-bit integer.
_LONG_MIN, _LONG_END = -(2.0**63), 2.0**63
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
# decimal(28,6) holds 22 integer digits.
_MONEY_LIMIT = 1e22
# Scale used to truncate money: wide enough that the shortest decimal form of any
# double below the money limit survives without rounding up across a whole unit.
_TRUNCATE_TYPE = T.DecimalType(38, 16)


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), value.cast("string")))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_fractional(c: Column) -> Column:
    """True for a non-NULL, non-NaN float that is not a whole number."""
    x = c.cast("double")
    return x.isNotNull() & ~F.isnan(x) & ((x % 1) != 0)


def to_whole_long(c: Column, name: str, dtype: T.DataType | None = None) -> Column:
    """An id stored as a float becomes a 64-bit integer: 5.0 gives 5, NaN gives NULL.

    A fractional value or one outside the 64-bit range fails the job.  Integer inputs
    (a column that some files store as long) pass through unchanged.
    """
    if dtype is not None and isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("long")
    x = nan_to_null(c.cast("double"))
    return (
        F.when(x.isNull(), F.lit(None).cast("long"))
        .when((x < _LONG_MIN) | (x >= _LONG_END), _fail(f"{name} outside the 64-bit range: ", x))
        .when((x % 1) != 0, _fail(f"{name} is not a whole number: ", x))
        .otherwise(x.cast("long"))
    )


def to_int(c: Column, name: str) -> Column:
    """A count becomes a 32-bit integer; a value outside its range fails the job."""
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when((c < _INT_MIN) | (c > _INT_MAX), _fail(f"{name} does not fit a 32-bit int: ", c))
        .otherwise(c.cast("int"))
    )


def to_money(c: Column, name: str, dtype: T.DataType | None = None) -> Column:
    """Money as decimal(28,6), rounded half away from zero; NaN gives NULL.

    A value of 10^22 or more in absolute terms fails the job.
    """
    if dtype is not None and isinstance(dtype, T.DecimalType):
        return c.cast(MONEY)
    x = nan_to_null(c.cast("double"))
    return (
        F.when(x.isNull(), F.lit(None).cast(MONEY))
        .when(F.abs(x) >= _MONEY_LIMIT, _fail(f"{name} does not fit decimal(28,6): ", x))
        .otherwise(x.cast(MONEY))
    )


def truncate_money(c: Column, name: str) -> Column:
    """Money truncated toward zero to whole units (99.99 -> 99, -1.7 -> -1), NULL kept."""
    x = nan_to_null(c.cast("double"))
    d = x.cast(_TRUNCATE_TYPE)
    whole = F.when(d < 0, F.ceil(d)).otherwise(F.floor(d))
    return (
        F.when(x.isNull(), F.lit(None).cast(MONEY))
        .when(F.abs(x) >= _MONEY_LIMIT, _fail(f"{name} does not fit decimal(28,6): ", x))
        .otherwise(whole.cast(MONEY))
    )


def truncate_decimal(c: Column) -> Column:
    """Truncate a decimal column toward zero, keeping decimal(28,6)."""
    d = c.cast(MONEY)
    return F.when(d < 0, F.ceil(d)).otherwise(F.floor(d)).cast(MONEY)


def render(c: Column, dtype: T.DataType) -> Column:
    """Text of one key part: integers in decimal, timestamps as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def not_null_all(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def any_null(cols: list[str]) -> Column:
    return ~not_null_all(cols)
