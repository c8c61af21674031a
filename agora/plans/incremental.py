"""Incremental maintenance of the order fact.

The table is partitioned by purchase month, and every month has a folder of its
own. ``build_versioned`` writes the first version. ``upsert_fct_orders`` merges
a later batch:

1. the affected orders are every order touched by the batch (new or changed
   orders, items, payments or reviews, and orders of changed buyer rows);
2. their fact rows are recomputed from the complete sources, restricted to
   those orders by semi joins, so the work scales with the batch, not with
   history;
3. months with an affected order are written again, to a fresh folder: their
   present rows without the affected keys plus the recomputed rows;
4. each of these months is pointed to its new files. All others keep theirs.

A stop before step 4 leaves the table as it was. A stop during step 4 leaves
some months new and others old, all of them whole. Running the merge again
recomputes the same rows, so it is idempotent and restartable and never
duplicates an order key.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.plans.warehouse import Warehouse
from agora.session import saved
from agora.sources.raw import Raw, raw_from_frames
from agora.sources.schemas import TABLES

MONTH = "order_month"


def _by_month(fct_orders: DataFrame) -> DataFrame:
    return fct_orders.withColumn(MONTH, F.coalesce(F.date_format("purchased_at", "yyyy-MM"), F.lit("unknown")))


def _write_months(rows: DataFrame, root: str) -> dict[str, str]:
    """Write rows into a fresh folder and return the folder of every month that has any."""
    spark, version = rows.sparkSession, os.path.join(root, f"v-{uuid.uuid4().hex}")
    rows.write.partitionBy(MONTH).parquet(version)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{version}/{MONTH}=*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [status.getPath() for status in found or ()]
    return {folder.getName().removeprefix(f"{MONTH}="): folder.toString() for folder in folders}


def _read(spark: SparkSession, table: str) -> DataFrame:
    spark.catalog.refreshTable(table)
    return spark.table(table).drop(MONTH)


def build_versioned(df: DataFrame, table: str, root: str) -> DataFrame:
    """Write ``df`` as the first version of ``table`` under ``root`` and register the table there."""
    spark = df.sparkSession
    database = table.split(".")[0] if "." in table else None
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = _by_month(df)
    folders = _write_months(rows, root)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({MONTH}) LOCATION '{root}/months'")
    for month, folder in folders.items():
        spark.sql(f"ALTER TABLE {table} ADD PARTITION ({MONTH} = '{month}') LOCATION '{folder}'")
    return _read(spark, table)


def affected_orders(sources: Raw, changed: Raw) -> DataFrame:
    """Order ids touched by a batch of changed rows."""
    keys = [
        changed.orders.select("order_id"),
        changed.order_items.select("order_id"),
        changed.order_payments.select("order_id"),
        changed.order_reviews.select("order_id"),
        sources.orders.join(changed.customers.select("customer_id"), "customer_id", "left_semi").select("order_id"),
    ]
    out = keys[0]
    for k in keys[1:]:
        out = out.unionByName(k)
    return out.where(F.col("order_id").isNotNull()).distinct()


def _restricted(sources: Raw, orders: DataFrame) -> Raw:
    """The sources limited to the given orders (and their buyer rows)."""
    frames = {}
    for name in ("orders_dataset", "order_items_dataset", "order_payments_dataset", "order_reviews_dataset"):
        frames[name] = sources.table(name).join(orders, "order_id", "left_semi")
    buyers = frames["orders_dataset"].select("customer_id")
    frames["customers_dataset"] = sources.customers.join(buyers, "customer_id", "left_semi")
    for name in TABLES:
        frames.setdefault(name, sources.table(name))
    return raw_from_frames(sources.spark, frames)


def upsert_fct_orders(spark: SparkSession, table: str, root: str, sources: Raw, changed: Raw) -> DataFrame:
    """Merge the orders touched by ``changed`` into the order fact ``table``, by order key."""
    # Every source is restricted to these orders, so they are looked for once.
    keys = saved(affected_orders(sources, changed), "affected-orders")
    order_keys = keys.withColumnRenamed("order_id", "order_key")
    recomputed = _by_month(Warehouse(_restricted(sources, keys)).fct_orders)
    current = spark.table(table)
    new_months = sources.orders.join(keys, "order_id", "left_semi").select(
        F.col("order_purchase_timestamp").alias("purchased_at"))
    touched = [row[MONTH] for row in _by_month(new_months).select(MONTH).union(
        current.join(order_keys, "order_key", "left_semi").select(MONTH)).distinct().collect()]
    kept = current.where(F.col(MONTH).isin(touched)).join(order_keys, "order_key", "left_anti")
    folders = _write_months(kept.unionByName(recomputed), root)
    present = {row.partition.partition("=")[2] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for month in touched:
        part = f"PARTITION ({MONTH} = '{month}')"
        if month not in folders:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {part}")
        elif month in present:
            spark.sql(f"ALTER TABLE {table} {part} SET LOCATION '{folders[month]}'")
        else:
            spark.sql(f"ALTER TABLE {table} ADD {part} LOCATION '{folders[month]}'")
    return _read(spark, table)
