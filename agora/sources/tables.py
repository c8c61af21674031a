"""Publishing of tables so that a rerun, also from a new session, simply replaces them.

Each table remembers what it was built from, so that a job which goes on from
published tables can tell whether they are the ones it needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def replace_table(df: DataFrame, database: str, name: str, *, source: str = "", key: str | None = None,
                  buckets: int = 1) -> DataFrame:
    """Write ``df`` as ``database.name`` in place of any earlier table and return the table.

    Every build goes to a folder of its own, and the table is pointed to it
    when all files are there. A build that fails leaves the earlier table as it
    was, and folders of earlier sessions or stopped runs are never in the way.
    Earlier builds stay on storage, so running readers keep their files.
    ``source`` names what the table was built from, see ``table_source``.

    With ``key`` the files are ``buckets`` of that column. Tables with the same
    key and number are joined and grouped by it without another shuffle.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    build = f"{name}-{uuid.uuid4().hex}"
    location = f"{spark.catalog.getDatabase(database).locationUri}/{build}"
    if key is None:
        df.write.option("compression", "zstd").parquet(location)
        return point_table(spark, database, name, location, df.schema, source=source)
    built, table = f"`{database}`.`{build.replace('-', '_')}`", f"`{database}`.`{name}`"
    (df.repartition(buckets, key).write.bucketBy(buckets, key).option("compression", "zstd").option("path", location)
     .saveAsTable(built, format="parquet"))
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {built} RENAME TO {table}")
    return _built_from(spark, table, source)


def point_table(spark: SparkSession, database: str, name: str, location: str, schema: StructType, *,
                source: str = "") -> DataFrame:
    """Make ``database.name`` the table of the Parquet files in ``location``, in place of any earlier table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    table = f"`{database}`.`{name}`"
    columns = [(field.name, field.dataType) for field in schema]
    if spark.catalog.tableExists(table) and [
            (field.name, field.dataType) for field in spark.table(table).schema] == columns and not any(
            column.isBucket for column in spark.catalog.listColumns(table)):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=location, source="parquet", schema=schema)
    return _built_from(spark, table, source)


def _built_from(spark: SparkSession, table: str, source: str) -> DataFrame:
    value = source.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('built_from' = '{value}')")
    return spark.table(table)


def table_source(spark: SparkSession, database: str, name: str) -> str | None:
    """What ``database.name`` was built from; None if there is no such table."""
    table = f"`{database}`.`{name}`"
    if not spark.catalog.tableExists(table):
        return None
    return {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get("built_from", "")
