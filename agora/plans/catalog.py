"""What the warehouse holds: size, columns and first rows of every raw table and published model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.plans.refresh import LAYERS, UnknownTable, published_tables
from agora.sources.raw import Raw


def _layer(name: str) -> str:
    return LAYERS.get(name, "raw")


def catalog_overview(raw: Raw, *, prefix: str = "") -> DataFrame:
    """Rows and columns of every table: ``layer, table_name, row_count, column_count``.

    The models are read as published, none is built. Counts come from the
    tables' file footers, in one job.
    """
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(_layer(name)).alias("layer"), F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("long").alias("column_count"))
        for name, df in published_tables(raw, prefix=prefix).items()]
    return reduce(DataFrame.union, counts)


def _table(raw: Raw, layer: str, name: str, prefix: str) -> DataFrame:
    tables = published_tables(raw, prefix=prefix)
    if name not in tables or _layer(name) != layer:
        raise UnknownTable(f"{layer}.{name}")
    return tables[name]


def table_columns(raw: Raw, layer: str, name: str, *, prefix: str = "") -> DataFrame:
    """The columns of one table in their order: ``position, column_name, data_type``."""
    columns = [(at, *column) for at, column in enumerate(_table(raw, layer, name, prefix).dtypes, 1)]
    return raw.spark.createDataFrame(columns, "position int, column_name string, data_type string")


def preview(raw: Raw, layer: str, name: str, *, rows: int = 10, prefix: str = "") -> DataFrame:
    """Some whole rows of one table, all if it has fewer."""
    return _table(raw, layer, name, prefix).limit(rows)
