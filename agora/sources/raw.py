"""Readers for the raw marketplace exports.

``load_raw(spark, data_dir)`` returns a ``Raw`` bundle whose attributes are the
nine exports as DataFrames, read lazily from ``<data_dir>/<table>.parquet``
and checked against the declared schemas. Nothing is cleaned here: repeated
rows, NULLs and odd statuses stay as they are.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A source's columns differ from the declared schema."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def conform(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Check ``df`` against ``schema`` and return it with the declared column order.

    Names must match exactly. Types must match, except that integer widths may
    widen to bigint and zoned timestamps are not accepted for zoneless ones.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    expected = {f.name: f.dataType for f in schema.fields}
    missing = sorted(set(expected) - set(actual))
    extra = sorted(set(actual) - set(expected))
    if missing or extra:
        raise SchemaMismatch(f"{name}: missing columns {missing}, unexpected columns {extra}")
    widenable = (T.IntegerType, T.ShortType, T.ByteType)
    cols = []
    for f in schema.fields:
        got = actual[f.name]
        if got == f.dataType:
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, T.LongType) and isinstance(got, widenable):
            cols.append(F.col(f.name).cast(T.LongType()).alias(f.name))
        else:
            raise SchemaMismatch(f"{name}.{f.name}: declared {f.dataType.simpleString()}, found {got.simpleString()}")
    return df.select(*cols)


def export_files(spark: SparkSession, data_dir: str) -> tuple:
    """Name, size and time of every file of the exports in ``data_dir``, as far as they exist."""
    hadoop, found = spark._jvm.org.apache.hadoop.fs, []
    for name in TABLES:
        path = hadoop.Path(table_path(data_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        listed = files.listFiles(path, True) if files.exists(path) else None
        while listed is not None and listed.hasNext():
            file = listed.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one export from ``<data_dir>/<name>.parquet`` with its declared schema.

    The columns of the files are compared with the declared ones first: a
    missing, renamed or retyped column raises instead of reading as NULL, and
    so does a missing file.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        raise FileNotFoundError(path.toString())
    return conform(spark.read.parquet(path.toString()), TABLES[name], name)


def read_csv_table(spark: SparkSession, path: str, name: str, null_value: str = "") -> DataFrame:
    """Read one CSV export (header row, RFC 4180 quoting) with its declared schema.

    Review messages contain quoted line breaks and doubled quotes, so the reader
    runs in multi-line mode with ``"`` as the escape character. Zip prefixes are
    declared as strings, which keeps their leading zeros. ``null_value`` is the
    text that stands for NULL (by default an empty field). In files whose
    records end in CR LF, Spark's parser turns CR LF inside quoted values into
    LF; files with LF record ends keep embedded CR LF intact.
    """
    schema = TABLES[name]
    header = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).columns
    header = [h.lstrip("\ufeff") for h in header]
    if header != schema.fieldNames():
        raise SchemaMismatch(f"{name}: header {header} differs from declared {schema.fieldNames()}")
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", null_value)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


@dataclass
class Raw:
    """The nine raw exports, loaded lazily on first attribute access."""

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("customers_dataset")

    @property
    def orders(self) -> DataFrame:
        return self.table("orders_dataset")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items_dataset")

    @property
    def order_payments(self) -> DataFrame:
        return self.table("order_payments_dataset")

    @property
    def order_reviews(self) -> DataFrame:
        return self.table("order_reviews_dataset")

    @property
    def products(self) -> DataFrame:
        return self.table("products_dataset")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers_dataset")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation_dataset")

    @property
    def category_translation(self) -> DataFrame:
        return self.table("category_translation")


def load_raw(spark: SparkSession, data_dir: str) -> Raw:
    return Raw(spark, data_dir)


def raw_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Raw:
    """A ``Raw`` bundle over DataFrames already in hand (tests, catalog tables)."""
    raw = Raw(spark, "")
    for name, df in frames.items():
        raw._cache[name] = conform(df, TABLES[name], name)
    return raw


def raw_from_catalog(spark: SparkSession, database: str = "raw") -> Raw:
    """A ``Raw`` bundle over tables written by the raw ingest job."""
    return raw_from_frames(spark, {name: spark.table(f"{database}.{name}") for name in TABLES})
