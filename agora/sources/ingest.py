"""Raw ingest jobs: full reloads and incremental loads of arriving files.

``ingest_raw`` reads each export with its declared schema and replaces the
``raw.<table>`` table, so a rerun or a restart after a failure always ends
with the same tables and counts.

``ingest_new_files`` loads files that land over time in
``<landing>/<table>/``. It runs a Structured Streaming file source with the
available-now trigger: the stream's checkpoint records every file already
read, and the file sink commits each batch atomically through its metadata
log, so every file is loaded exactly once however often the job is stopped
and restarted.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from agora.sources.raw import read_table
from agora.sources.schemas import TABLES
from agora.sources.tables import replace_table

#: File streams skip files much older than the newest one they have seen; no late file is old enough for that.
ANY_AGE = "36500d"


def ingest_raw(spark: SparkSession, data_dir: str, *, database: str = "raw",
               tables: Sequence[str] = tuple(TABLES)) -> DataFrame:
    """Load every export into ``<database>.<table>``, replacing earlier loads.

    Returns ``table_name, row_count`` (rows written, read back from the table).
    A missing file or a column mismatch raises before anything is replaced.
    """
    frames = {name: read_table(spark, data_dir, name) for name in tables}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    counts = []
    for name, df in frames.items():
        counts.append((name, replace_table(df, database, name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def ingest_new_files(spark: SparkSession, landing_dir: str, checkpoint_root: str, *, database: str = "raw",
                     tables: Sequence[str] = tuple(TABLES), table_root: str | None = None) -> DataFrame:
    """Append the rows of not-yet-loaded files under ``<landing_dir>/<table>/`` to the raw tables.

    Files may arrive directly in the table's folder or in one sub-folder per
    delivery. ``checkpoint_root`` must be on shared storage; it holds one
    stream checkpoint per table. The tables are loaded side by side, since few
    new files keep few tasks busy. Returns ``table_name, row_count`` of the raw
    tables after the run.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def load(name: str) -> tuple[str, int]:
        source = os.path.join(landing_dir, name, "*")
        stream = spark.readStream.schema(TABLES[name]).option("maxFileAge", ANY_AGE).parquet(source)
        writer = (
            stream.writeStream.format("parquet")
            .option("checkpointLocation", os.path.join(checkpoint_root, name))
            .trigger(availableNow=True)
        )
        if table_root is None:
            query = writer.toTable(f"{database}.{name}")
        else:
            query = writer.start(os.path.join(table_root, name))
        query.awaitTermination()
        if table_root is None:
            loaded = spark.table(f"{database}.{name}")
        else:
            loaded = spark.read.schema(TABLES[name]).parquet(os.path.join(table_root, name))
        return name, loaded.count()

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        counts = list(pool.map(load, tables))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def ingest_csv(spark: SparkSession, csv_dir: str, *, database: str = "raw",
               tables: Sequence[str] = tuple(TABLES), null_value: str = "") -> DataFrame:
    """Load ``<csv_dir>/<table>.csv`` (a file or a folder of parts) into ``<database>.<table>``.

    Headers must equal the declared column names; values are parsed with the
    declared types (zip prefixes stay text with their leading zeros, quoted
    line breaks and doubled quotes inside reviews are kept; ``null_value`` is
    the text standing for NULL). Earlier loads are replaced. Returns
    ``table_name, row_count``.
    """
    from agora.sources.raw import read_csv_table

    frames = {name: read_csv_table(spark, os.path.join(csv_dir, f"{name}.csv"), name, null_value)
              for name in tables}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    counts = []
    for name, df in frames.items():
        counts.append((name, replace_table(df, database, name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count long")
