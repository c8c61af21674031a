"""Refreshing one model, testing one table, browsing the catalog and answering from published marts."""

from __future__ import annotations

import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from agora.plans import catalog, dashboard
from agora.plans import reports as R
from agora.plans.refresh import LAYERS, READS, UnknownTable, downstream, refresh, run_table_tests
from agora.plans.warehouse import Warehouse, publish
from agora.sources.raw import load_raw
from agora.sources.schemas import TABLES

PREFIX = "refreshed_"


@pytest.fixture(scope="module")
def exports(sf0001, tmp_path_factory):
    """A copy of the exports that the tests may change."""
    folder = tmp_path_factory.mktemp("exports")
    for name in TABLES:
        os.makedirs(folder / f"{name}.parquet")
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), folder / f"{name}.parquet" / "first.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def published(spark, exports):
    wh = Warehouse(load_raw(spark, exports))
    publish(wh, prefix=PREFIX)
    return wh


def files(spark) -> dict[str, set[str]]:
    return {name: set(spark.table(f"{PREFIX}{layer}.{name}").inputFiles()) for name, layer in LAYERS.items()}


def rows(df):
    return sorted(df.drop("created_at").collect(), key=str)


def test_declared_reads_are_what_the_models_read(spark, exports, published):
    wh = Warehouse(load_raw(spark, exports))
    for name, layer in LAYERS.items():
        plan = wh.model(name)._jdf.queryExecution().analyzed().toString()
        read = set(re.findall(rf"spark_catalog\.{PREFIX}\w+\.(\w+)", plan))
        assert read == {source for source in READS[name] if source not in TABLES}, name
        wh.use(name, spark.table(f"{PREFIX}{layer}.{name}"))


def test_downstream_of_orders():
    assert downstream("stg_orders") == [
        "stg_orders", "int_customer_orders", "int_rfm_scores", "int_product_performance", "int_seller_performance",
        "dim_customers", "dim_products", "dim_sellers", "fct_orders", "fct_order_items"]
    assert downstream("orders_dataset") == downstream("stg_orders")
    assert downstream("int_rfm_scores") == ["int_rfm_scores", "dim_customers"]
    assert downstream("fct_orders") == ["fct_orders"]
    with pytest.raises(UnknownTable):
        downstream("fct_refunds")


def test_refresh_equals_a_full_build_and_leaves_the_rest(spark, exports, published):
    before = files(spark)
    raw = load_raw(spark, exports)
    # A made-up order of an existing buyer, with a status that no test accepts.
    added = raw.orders.limit(1).withColumn("order_id", F.lit("f" * 32)).withColumn("order_status", F.lit("lost"))
    added.coalesce(1).write.mode("append").parquet(os.path.join(exports, "orders_dataset.parquet"))
    raw = load_raw(spark, exports)
    report = {row.model_name: row for row in refresh(raw, "stg_orders", prefix=PREFIX,
                                                     store_database="refreshed_results").collect()}
    assert list(report) == downstream("stg_orders")
    assert (report["stg_orders"].tests, report["stg_orders"].failed_tests) == (0, 0)
    assert report["fct_orders"].tests == 8 and report["fct_orders"].failed_tests >= 1
    stored = spark.table("refreshed_results.accepted_values_fct_orders_order_status")
    assert "lost" in {row.value_field for row in stored.collect()}
    after = files(spark)
    assert {name for name in LAYERS if after[name] != before[name]} == set(report)

    whole = Warehouse(raw)
    first = {name: rows(spark.table(f"{PREFIX}{layer}.{name}")) for name, layer in LAYERS.items()}
    for name in LAYERS:
        assert first[name] == rows(whole.model(name)), name
    refresh(raw, "stg_orders", prefix=PREFIX, store_database=None)
    assert {name: rows(spark.table(f"{PREFIX}{layer}.{name}")) for name, layer in LAYERS.items()} == first


def test_one_tables_tests_run_alone(spark, exports, published):
    raw, before = load_raw(spark, exports), files(spark)
    found = run_table_tests(raw, "fct_orders", prefix=PREFIX, store_database=None).collect()
    assert len(found) == 8 and {row.table_name for row in found} == {"fct_orders"} and files(spark) == before
    assert run_table_tests(raw, "orders_dataset", prefix=PREFIX, store_database=None).count() == 7
    with pytest.raises(UnknownTable):
        run_table_tests(raw, "stg_orders", prefix=PREFIX)


def test_catalog_lists_and_shows_every_table(spark, exports, published):
    raw = load_raw(spark, exports)
    found = {(row.layer, row.table_name): (row.row_count, row.column_count)
             for row in catalog.catalog_overview(raw, prefix=PREFIX).collect()}
    assert len(found) == 26
    for (layer, name), (count, columns) in found.items():
        df = raw.table(name) if layer == "raw" else spark.table(f"{PREFIX}{layer}.{name}")
        assert (count, columns) == (df.count(), len(df.columns))
        assert catalog.preview(raw, layer, name, prefix=PREFIX).count() == min(10, count)
    assert [tuple(row) for row in catalog.table_columns(raw, "staging", "stg_sellers", prefix=PREFIX).collect()][0] == (
        1, "seller_id", "string")
    for layer, name in (("raw", "stg_orders"), ("marts", "orders"), ("attic", "fct_orders")):
        with pytest.raises(UnknownTable):
            catalog.preview(raw, layer, name, prefix=PREFIX)


def test_a_new_session_answers_from_the_marts_alone(spark, sf0001, tmp_path):
    data = tmp_path / "exports"
    data.mkdir()
    for name in TABLES:
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), data / f"{name}.parquet")
    folder = f"file://{tmp_path}/snapshots"
    with pytest.raises(dashboard.NothingPublished):
        dashboard.open_marts(spark, folder)
    wh = Warehouse(load_raw(spark, str(data)))
    dashboard.publish_marts(wh, folder, database="snapshot_marts")
    first = rows(dashboard.dashboard(dashboard.open_marts(spark, folder)))
    overview = R.kpi_overview(R.orders_in_categories(wh.fct_orders, wh.fct_order_items, wh.dim_products, None)).first()
    assert ("overview", "all", *overview) in {tuple(row) for row in first}
    assert len({row.label for row in first if row.section == "category"}) == 10

    shutil.rmtree(data)
    # A stopped build has no mark and is never read.
    os.makedirs(tmp_path / "snapshots" / "99991231T000000.000000-stopped" / "dim_customers")
    later = spark.newSession()
    assert rows(dashboard.dashboard(dashboard.open_marts(later, folder))) == first
    assert spark.table("snapshot_marts.fct_orders").count() > 0
