"""History of a table that arrives as successive full exports.

``load_export`` compares an export with the rows that are current in the saved
history. Rows found in both stay as they are; the others begin or end a version.
Since whole rows are compared, NULL equals NULL, repeated rows count once, and
no key is needed.

The history is partitioned. The current versions form one part, and the
versions that an export ended form another, which later loads neither read nor
write. All files of a load are written first. Then its ended versions are added
and the current part is pointed to its new files. A load that stops before the
last step is repaired by running it again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PART, _CURRENT, _LOADED = "part", "current", "last_export"


def history(spark: SparkSession, name: str, *, database: str = "snapshots") -> DataFrame:
    """All versions: the export's columns, ``valid_from`` and ``valid_to`` (NULL while current)."""
    table = f"`{database}`.`{name}`"
    spark.catalog.refreshTable(table)
    return spark.table(table).drop(_PART)


def as_of(versions: DataFrame, day: dt.date) -> DataFrame:
    """The rows as the latest export up to ``day`` had them, in the export's columns."""
    return versions.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
                          ).drop("valid_from", "valid_to")


def _last_export(spark: SparkSession, table: str) -> dt.date | None:
    properties = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return dt.date.fromisoformat(properties[_LOADED]) if _LOADED in properties else None


def load_export(export: DataFrame, day: dt.date, name: str, *, database: str = "snapshots") -> DataFrame:
    """Add the full export of ``day`` to the history ``database.name`` and return the history.

    A row that the export no longer has ends on ``day``. Loading the latest
    export again changes nothing. An earlier one, or a different one of the same
    day, raises ``ValueError``.
    """
    spark, table = export.sparkSession, f"`{database}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    folder = f"{spark.catalog.getDatabase(database).locationUri}/{name}-{uuid.uuid4().hex}"
    rows = export.select("*", F.lit(day).alias("valid_from"), F.lit(True).alias("_exported"))
    last = None
    if spark.catalog.tableExists(table):
        last = _last_export(spark, table)
        spark.catalog.refreshTable(table)
        rows = rows.unionByName(spark.table(table).where(F.col(_PART) == _CURRENT).select(
            *export.columns, "valid_from", F.lit(False).alias("_exported")))
    else:
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in export.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}, valid_from date, valid_to date, {_PART} string) USING parquet "
                  f"PARTITIONED BY ({_PART}) LOCATION '{folder}'")
    found = rows.groupBy(*export.columns).agg(
        F.min("valid_from").alias("valid_from"), F.bool_or("_exported").alias("_exported"),
        F.bool_and("_exported").alias("_new"))
    if last and day <= last:
        if day < last or not found.where(~F.col("_exported") | F.col("_new")).isEmpty():
            raise ValueError(f"the history of {name} already has the export of {last}")
        return history(spark, name, database=database)
    versions = found.select(
        *export.columns, "valid_from", F.when(~F.col("_exported"), F.lit(day)).alias("valid_to"),
        F.when(F.col("_exported"), _CURRENT).otherwise(day.isoformat()).alias(_PART))
    versions.write.partitionBy(_PART).parquet(folder)
    written = {row[0] for row in spark.read.schema(versions.schema).parquet(folder).select(_PART).distinct().collect()}
    for part in (day.isoformat(), _CURRENT):
        place = f"PARTITION ({_PART} = '{part}')"
        if part in written:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {place} LOCATION '{folder}/{_PART}={part}'")
            spark.sql(f"ALTER TABLE {table} {place} SET LOCATION '{folder}/{_PART}={part}'")
        elif part == _CURRENT:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {place}")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{_LOADED}' = '{day.isoformat()}')")
    return history(spark, name, database=database)
