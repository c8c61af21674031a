"""The dashboard's figures from a published snapshot of the star schema.

``publish_marts`` saves the five marts side by side in a folder of their own
and marks the folder as complete when all are there. ``open_marts`` takes the
newest complete one, so a reader needs neither the raw exports nor a catalog
that remembers earlier sessions, and never sees marts of different builds.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.plans import reports as R
from agora.plans.warehouse import Warehouse
from agora.sources.tables import point_table

MARTS = Warehouse.MODELS["marts"]
_COMPLETE = "complete"


class NothingPublished(FileNotFoundError):
    """The folder holds no complete snapshot of the marts."""


def publish_marts(wh: Warehouse, folder: str, *, database: str = "marts") -> str:
    """Save the marts as a new snapshot in ``folder``, point the database's tables to it and return its path.

    Earlier snapshots stay as they are, for readers that have them open.
    """
    built = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    path = f"{folder}/{built}"
    for name in MARTS:
        wh.model(name).write.option("compression", "zstd").parquet(f"{path}/{name}")
    wh.spark.range(0).write.parquet(f"{path}/{_COMPLETE}")
    for name in MARTS:
        point_table(wh.spark, database, name, f"{path}/{name}", wh.model(name).schema, source=wh.raw.data_dir)
    return path


def open_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five marts of the newest complete snapshot in ``folder``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/{_COMPLETE}/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    complete = [str(status.getPath().getParent().getParent()) for status in found or ()]
    if not complete:
        raise NothingPublished(folder)
    return {name: spark.read.parquet(f"{max(complete)}/{name}") for name in MARTS}


def dashboard(marts: dict[str, DataFrame]) -> DataFrame:
    """Every figure of the dashboard in long form.

    ``section, label, order_count, customer_count, revenue, avg_order_value``;
    measures that a section doesn't have are NULL. Sections: ``overview``
    (label ``all``), ``month`` (label: its first day), ``segment`` (NULL: people
    without one) and ``category`` (the ten with the highest item revenue).
    """
    orders = R.orders_in_categories(marts["fct_orders"], marts["fct_order_items"], marts["dim_products"], None)
    categories = R.top_categories(marts["fct_order_items"], marts["dim_products"])
    sections = {
        "overview": R.kpi_overview(orders).select(
            F.lit("all").alias("label"), F.col("total_orders").alias("order_count"),
            F.col("total_customers").alias("customer_count"), F.col("total_revenue").alias("revenue"),
            "avg_order_value"),
        "month": R.monthly_orders(orders).select(
            F.date_format("month", "yyyy-MM-dd").alias("label"), "order_count", "revenue"),
        "segment": R.segment_counts(marts["dim_customers"]).select(
            F.col("customer_segment").alias("label"), "customer_count"),
        "category": categories.select(F.col("category_english").alias("label"), "order_count", "revenue"),
    }
    figures = None
    for name, part in sections.items():
        part = part.select(F.lit(name).alias("section"), "*")
        figures = part if figures is None else figures.unionByName(part, allowMissingColumns=True)
    return figures
