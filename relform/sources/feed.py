"""Reading the delivery feed: drop files, their arrival rank and one typed feed.

A feed arrives as Parquet drop files; ascending file name is arrival order.  Two
layouts are read:

* a folder of drop files (:func:`scan_feed`), where each row's file and row come
  from Parquet metadata (``_metadata.file_name`` and ``_metadata.row_index``);
* one combined table (:func:`read_feed_table`) whose ``source_file`` and
  ``file_row`` columns already name each row's drop file and row.

Both give a *positioned* feed: ``src_batch`` (0-based rank of the file name),
``src_row`` (row in the file) and ``source_file``; later steps order updates by
``(src_batch, src_row)``.  :func:`conform`
turns the 24 columns into the model's types.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relform.functions import scalars
from relform.operators.keys import dense_ids
from relform.schema import BATCH, FEED_COLUMNS, FEED_TYPES, FILE_ROW, MONEY, ROW, SOURCE_FILE
from relform.sources.work import materialize

# Extra columns of the internal feed: money truncated toward zero from the raw value,
# so that truncation never sees a value already rounded to six places.
UNITS = {"item_price": "item_price_units", "item_discount": "item_discount_units"}

# The order discount before rounding: two discounts that differ only beyond the sixth
# place are still two different headers of one order.
EXACT_DISCOUNT = "order_discount_exact"

_IDS = ("order_id", "user_id", "store_id", "item_id", "driver_id", "item_replaced_id")
_COUNTS = ("item_quantity", "item_canceled_quantity")
_MONEY = ("order_discount", "item_price", "item_discount")


class MissingColumnError(ValueError):
    """A drop file lacks a column that the loads need."""


def require_columns(columns: Iterable[str], where: str) -> None:
    have = set(columns)
    missing = [c for c in FEED_COLUMNS if c not in have]
    if missing:
        raise MissingColumnError(f"{where} lacks required feed columns: {', '.join(missing)}")


FOOTER_READERS = 16


def file_ranks(names: DataFrame) -> DataFrame:
    """``source_file`` -> ``src_batch``, the 0-based rank of the name in ascending order.

    One row per drop file is ranked, never rows of the feed.
    """
    distinct = names.select(SOURCE_FILE).where(F.col(SOURCE_FILE).isNotNull()).distinct()
    return dense_ids(distinct, [SOURCE_FILE], BATCH, start=-1).withColumn(BATCH, F.col(BATCH).cast("int"))


def with_positions(df: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """Add ``src_batch`` and ``src_row`` to rows carrying ``source_file`` and ``file_row``.

    The ranks are a stored table, so Spark chooses the join by their measured size.
    """
    joined = df.join(file_ranks(df) if ranks is None else ranks, SOURCE_FILE)
    return joined.withColumn(ROW, F.col(FILE_ROW).cast("long"))


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """The combined feed table at ``path``, checked for the 24 required columns."""
    df = spark.read.parquet(path)
    require_columns(df.columns, path)
    if SOURCE_FILE not in df.columns or FILE_ROW not in df.columns:
        raise MissingColumnError(f"{path} must name each row's {SOURCE_FILE} and {FILE_ROW}")
    return df


def _convert(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if name in _IDS:
        return scalars.to_whole_long(c, name, dtype).alias(name)
    if name in _COUNTS:
        whole = c if isinstance(dtype, (T.LongType, T.IntegerType)) else scalars.to_whole_long(c, name, dtype)
        return scalars.to_int(whole, name).alias(name)
    if name in _MONEY:
        return scalars.to_money(c, name, dtype).alias(name)
    target = FEED_TYPES[name]
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    if isinstance(target, T.TimestampNTZType) and isinstance(dtype, T.LongType):
        # Nanosecond timestamps read as longs: keep microseconds, without a time zone.
        return F.timestamp_add("MICROSECOND", F.floor(c / F.lit(1000)), epoch).alias(name)
    if isinstance(target, T.TimestampNTZType) and isinstance(dtype, T.TimestampType):
        # Instants stored adjusted to UTC: their UTC wall clock, whatever the session zone.
        return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch).alias(name)
    return c.cast(target).alias(name)


def _units(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.DecimalType):
        return scalars.truncate_decimal(c).alias(UNITS[name])
    return scalars.truncate_money(c, name).alias(UNITS[name])


def conform_columns(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The 24 feed columns in the model's types, plus truncated money and ``keep``.

    ids become 64-bit integers (5.0 -> 5, NaN -> NULL, 5.5 fails), counts 32-bit
    integers (overflow fails), money decimal(28,6) rounded half away from zero
    (NaN -> NULL), timestamps stay microseconds without zone, text is unchanged.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [F.col(k) for k in keep]
    cols += [_convert(n, types[n]) for n in FEED_COLUMNS]
    cols += [_units(n, types[n]) for n in UNITS]
    cols += [scalars.nan_to_null(F.col("order_discount").cast("double")).alias(EXACT_DISCOUNT)]
    return df.select(*cols)


def conform(positioned: DataFrame) -> DataFrame:
    """Typed, positioned feed: ``src_batch``, ``src_row``, the 24 columns and units."""
    return conform_columns(positioned, keep=(BATCH, ROW))


def feed_from_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a combined feed table and return the typed, positioned feed."""
    return typed_feed(read_feed_table(spark, path))


def typed_feed(raw: DataFrame) -> DataFrame:
    """The typed, positioned feed of raw rows that name their drop file and row."""
    typed = conform_columns(raw, keep=(SOURCE_FILE, FILE_ROW))
    return with_positions(typed).select(BATCH, ROW, SOURCE_FILE, *FEED_COLUMNS, *UNITS.values(), EXACT_DISCOUNT)


def empty_feed(spark: SparkSession) -> DataFrame:
    fields = [T.StructField(BATCH, T.IntegerType()), T.StructField(ROW, T.LongType())]
    fields += [T.StructField(SOURCE_FILE, T.StringType())]
    fields += [T.StructField(n, t) for n, t in FEED_TYPES.items()]
    fields += [T.StructField(u, MONEY) for u in UNITS.values()]
    fields += [T.StructField(EXACT_DISCOUNT, T.DoubleType())]
    return spark.createDataFrame([], T.StructType(fields))


def list_drop_files(spark: SparkSession, directory: str) -> list[str]:
    """Paths of the files in ``directory``, without reading them or their schemas.

    Names starting with ``_`` or ``.`` are skipped, as Spark does.  The listing is a
    ``binaryFile`` scan that selects only the path, so file contents are not read.
    """
    listing = spark.read.format("binaryFile").load(directory).select("path")
    return sorted(r["path"] for r in listing.collect())


def scan_feed(spark: SparkSession, directory: str) -> DataFrame:
    """Every Parquet drop file of ``directory`` as one typed, positioned feed.

    Names starting with ``_`` or ``.`` are skipped.  An empty folder gives an empty
    feed; a folder that does not exist is an error.
    """
    return scan_files(spark, list_drop_files(spark, directory))


def _footers(spark: SparkSession, files: list[str]) -> list[T.StructType]:
    with ThreadPoolExecutor(max_workers=FOOTER_READERS) as pool:
        return list(pool.map(lambda f: spark.read.parquet(f).schema, files))


def scan_files(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """The given drop files as one typed, positioned feed, ranked by file name.

    Each file's footer is checked for the 24 columns, and files are read in groups of
    equal footer schema, so a column stored as long in one file and as double in
    another is converted per group before the groups are unioned.  Nanosecond
    timestamps are read as longs and converted to microseconds.
    """
    files = sorted(set(files))
    if not files:
        return empty_feed(spark)
    # Footers are small; reading many of them concurrently hides each read's latency.
    try:
        schemas = _footers(spark, files)
    except AnalysisException as e:
        if "NANOS" not in str(e).upper():
            raise
        # Nanosecond timestamps (as pandas often writes them) are read as longs and
        # converted below; the setting stays on for this session's later reads.
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        schemas = _footers(spark, files)
    groups: dict[tuple, list[str]] = {}
    for f, schema in zip(files, schemas):
        require_columns(schema.fieldNames(), f)
        key = tuple((n, schema[n].dataType.simpleString()) for n in FEED_COLUMNS)
        groups.setdefault(key, []).append(f)
    parts = []
    for group in groups.values():
        df = spark.read.parquet(*group).select(
            F.col("_metadata.file_name").alias(SOURCE_FILE),
            F.col("_metadata.row_index").cast("long").alias(FILE_ROW),
            *FEED_COLUMNS,
        )
        parts.append(conform_columns(df, keep=(SOURCE_FILE, FILE_ROW)))
    typed = parts[0]
    for p in parts[1:]:
        typed = typed.unionByName(p)
    # File URIs may be percent-encoded; Parquet metadata gives the decoded name.
    names = sorted({unquote(f.rsplit("/", 1)[-1]) for f in files})
    ranks = spark.createDataFrame([(n, i) for i, n in enumerate(names)], f"{SOURCE_FILE} string, {BATCH} int")
    positioned = with_positions(typed, materialize(ranks.coalesce(1), "file-ranks"))
    return positioned.select(BATCH, ROW, SOURCE_FILE, *FEED_COLUMNS, *UNITS.values(), EXACT_DISCOUNT)
