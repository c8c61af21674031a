"""Rebuild one published model with everything that depends on it, and test what was rebuilt.

``READS`` declares what each model reads, so the models downstream of a change
follow from a walk over it. Only those are built again; they read all others
from their published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.plans.quality import WAREHOUSE_TESTS, run_data_tests, tests_of
from agora.plans.warehouse import Warehouse, publish
from agora.sources.raw import Raw
from agora.sources.schemas import TABLES
from agora.sources.tables import table_source

READS: dict[str, tuple[str, ...]] = {
    "stg_customers": ("customers_dataset",),
    "stg_sellers": ("sellers_dataset",),
    "stg_orders": ("orders_dataset",),
    "stg_order_items": ("order_items_dataset",),
    "stg_order_payments": ("order_payments_dataset",),
    "stg_order_reviews": ("order_reviews_dataset",),
    "stg_products": ("products_dataset", "category_translation"),
    "stg_geolocation": ("geolocation_dataset",),
    "int_customer_orders": ("stg_orders", "stg_customers", "stg_order_items", "stg_order_reviews"),
    "int_rfm_scores": ("int_customer_orders",),
    "int_product_performance": ("stg_products", "stg_order_items", "stg_orders", "stg_order_reviews"),
    "int_seller_performance": ("stg_sellers", "stg_order_items", "stg_orders", "stg_order_reviews"),
    "dim_customers": ("stg_customers", "int_customer_orders", "int_rfm_scores"),
    "dim_products": ("int_product_performance",),
    "dim_sellers": ("int_seller_performance",),
    "fct_orders": ("stg_orders", "stg_customers", "stg_order_items", "stg_order_payments", "stg_order_reviews"),
    "fct_order_items": ("stg_order_items", "stg_orders", "stg_customers"),
}
#: The layer of each model, in an order in which they can be built.
LAYERS = {name: layer for layer, names in Warehouse.MODELS.items() for name in names}


class UnknownTable(ValueError):
    """The warehouse has no table of this name."""


def downstream(name: str) -> list[str]:
    """The models that read a model or raw table, directly or through others, and the model itself; in build order."""
    if name not in READS and name not in TABLES:
        raise UnknownTable(name)
    found = {name}
    for model in LAYERS:
        if found.intersection(READS[model]):
            found.add(model)
    return [model for model in LAYERS if model in found]


def is_published(spark: SparkSession, data_dir: str, *, prefix: str = "") -> bool:
    """Whether all models are published and were built from the exports in ``data_dir``."""
    return all(table_source(spark, f"{prefix}{layer}", name) == data_dir for name, layer in LAYERS.items())


def published_tables(raw: Raw, *, prefix: str = "") -> dict[str, DataFrame]:
    """The raw exports and the published models by name."""
    models = {name: raw.spark.table(f"{prefix}{layer}.{name}") for name, layer in LAYERS.items()}
    return {name: raw.table(name) for name in TABLES} | models


def refresh(raw: Raw, name: str, *, prefix: str = "", store_database: str | None = "test_results") -> DataFrame:
    """Rebuild a model and all downstream of it: ``layer, model_name, row_count, tests, failed_tests``.

    Given a raw table's name, rebuild everything that reads it. All other
    models keep their files. The data tests declared on the rebuilt models run
    afterwards, and a failing one stops nothing; its rows are stored.
    """
    rebuilt = downstream(name)
    wh = Warehouse(raw)
    for model, layer in LAYERS.items():
        if model not in rebuilt:
            wh.use(model, raw.spark.table(f"{prefix}{layer}.{model}"))
    counts = {row.model_name: row.row_count for row in publish(wh, prefix=prefix, models=rebuilt).collect()}
    results: dict[str, list[bool]] = {model: [] for model in rebuilt}
    if tests := tests_of(rebuilt):
        for row in run_data_tests(published_tables(raw, prefix=prefix), tests, store_database=store_database).collect():
            results[row.table_name].append(row.passed)
    return raw.spark.createDataFrame(
        [(LAYERS[model], model, counts[model], len(passed), passed.count(False)) for model, passed in results.items()],
        "layer string, model_name string, row_count long, tests long, failed_tests long")


def run_table_tests(raw: Raw, name: str, *, prefix: str = "", store_database: str | None = "test_results") -> DataFrame:
    """Run the declared tests of one raw table or published model without building anything."""
    if name not in {test.table for test in WAREHOUSE_TESTS}:
        raise UnknownTable(f"no tests are declared for {name}")
    return run_data_tests(published_tables(raw, prefix=prefix), tests_of([name]), store_database=store_database)
