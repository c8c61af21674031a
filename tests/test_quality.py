"""Data tests, profiles and the quarantine on clean and deliberately dirty inputs."""

from __future__ import annotations

import copy
import datetime as dt

import pytest
from pyspark.sql import functions as F

from agora.plans import profiling as P
from agora.plans.quality import (
    WAREHOUSE_TESTS,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
    quarantine_table,
    run_data_tests,
)
from agora.plans.warehouse import Warehouse
from agora.sources.schemas import TABLES
from tests.fixtures import base_frames, raw_of


def model_tables(wh: Warehouse) -> dict:
    tables = {name: wh.raw.table(name) for name in
              ("customers_dataset", "orders_dataset", "order_items_dataset", "products_dataset", "sellers_dataset")}
    for name in ("int_customer_orders", "int_rfm_scores", "int_product_performance", "int_seller_performance",
                 "dim_customers", "dim_products", "dim_sellers", "fct_orders", "fct_order_items"):
        tables[name] = wh.model(name)
    return tables


def dirty_frames() -> dict:
    """The hand-made marketplace with injected faults (all made up for the tests)."""
    rows = copy.deepcopy(base_frames())
    rows["orders_dataset"].append(rows["orders_dataset"][0])  # one order row repeated
    rows["order_items_dataset"].append(("o404", 1, "p1", "s1", dt.datetime(2018, 5, 1), 10.0, 1.0))  # unknown order
    rows["orders_dataset"].append(("o5", None, "delivered", dt.datetime(2018, 4, 1), None, None, None,
                                   dt.datetime(2018, 4, 20)))  # no customer
    for k in ("o6", "o7"):
        rows["orders_dataset"].append((k, "c3", "lost", dt.datetime(2018, 4, 2), None, None, None,
                                       dt.datetime(2018, 4, 20)))  # unknown status
    return rows


def test_seventy_declared_tests():
    kinds = [t.kind for t in WAREHOUSE_TESTS]
    assert len(WAREHOUSE_TESTS) == 70
    assert (kinds.count("unique"), kinds.count("not_null"), kinds.count("accepted_values"),
            kinds.count("relationships")) == (13, 40, 10, 7)
    assert len({(t.table, t.column, t.kind) for t in WAREHOUSE_TESTS}) == 70


def test_all_tests_pass_on_clean_data(spark):
    report = run_data_tests(model_tables(Warehouse(raw_of(spark))), store_database="test_results_clean")
    failing = [tuple(r) for r in report.where(~F.col("passed")).collect()]
    assert report.count() == 70 and failing == []
    assert spark.table("test_results_clean.unique_fct_orders_order_key").count() == 0


def test_each_kind_fails_on_dirty_data(spark):
    raw = raw_of(spark, dirty_frames())
    orders = raw.orders
    dup = check_unique(orders, "order_id").collect()
    assert [(r["unique_field"], r["n_records"]) for r in dup] == [("o1", 2)]
    assert [r["order_id"] for r in check_not_null(orders, "customer_id").collect()] == ["o5"]
    bad = check_accepted_values(orders, "order_status", ["delivered", "canceled"]).collect()
    assert [(r["value_field"], r["n_records"]) for r in bad] == [("lost", 2)]
    orphans = check_relationships(raw.order_items, "order_id", orders, "order_id").collect()
    assert [r["from_field"] for r in orphans] == ["o404"]
    # A NULL key is skipped by the relationship test.
    assert check_relationships(orders, "customer_id", raw.customers, "customer_id").count() == 0

    report = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"]
              for r in run_data_tests(model_tables(Warehouse(raw)), store_database="test_results_dirty").collect()}
    assert report[("orders_dataset", "order_status", "accepted_values")] == 1
    assert report[("orders_dataset", "order_id", "unique")] == 1
    assert report[("order_items_dataset", "order_id", "relationships")] == 1


def test_profiles_count_null_keys_as_orphans_and_duplicates(spark):
    raw = raw_of(spark, dirty_frames())
    dups = {r["table_name"]: r["duplicates"] for r in P.duplicate_profile(raw).collect()}
    assert dups["orders_dataset"] == 1
    orphans = {(r["child"], r["parent"]): r["orphans"] for r in P.orphan_profile(raw).collect()}
    assert orphans[("order_items_dataset", "orders_dataset")] == 1
    assert orphans[("orders_dataset", "customers_dataset")] == 1
    assert orphans[("TOTAL", "ALL")] == sum(v for k, v in orphans.items() if k[0] != "TOTAL")
    nulls = {(r["table_name"], r["column_name"]): r["null_count"] for r in P.null_profile(raw).collect()}
    assert nulls[("orders_dataset", "customer_id")] == 1


def test_fct_order_items_drops_items_of_unknown_orders(spark):
    wh = Warehouse(raw_of(spark, dirty_frames()))
    assert wh.fct_order_items.where(F.col("order_key") == "o404").count() == 0
    assert wh.fct_orders.groupBy("order_key").count().where("count > 1").count() == 0


@pytest.mark.parametrize("table", ["orders_dataset", "order_items_dataset", "order_payments_dataset",
                                   "order_reviews_dataset"])
def test_quarantine_partitions_every_raw_row(spark, table):
    raw = raw_of(spark, dirty_frames())
    clean, quarantined = quarantine_table(raw, table)
    cols = TABLES[table].fieldNames()
    together = clean.unionByName(quarantined.drop("reason"))
    assert together.select(*cols).exceptAll(raw.table(table)).count() == 0
    assert raw.table(table).exceptAll(together.select(*cols)).count() == 0
    if table == "orders_dataset":
        reasons = {r["order_id"]: r["reason"] for r in quarantined.collect()}
        assert reasons == {"o1": "duplicate", "o5": "null_key", "o6": "bad_status", "o7": "bad_status"}
    if table == "order_items_dataset":
        assert [r["reason"] for r in quarantined.collect()] == ["orphan"]
    if table == "order_reviews_dataset":
        assert [(r["review_id"], r["reason"]) for r in quarantined.collect()] == [("r4", "bad_score")]


def test_quarantine_splits_a_hot_group_of_copies(spark):
    from agora.plans.quality import expand_copies

    groups = spark.createDataFrame([("a", 25_001), ("b", 1), ("c", 0)], "k string, n long")
    out = expand_copies(groups, "n", chunk=1000)
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 25_001, "b": 1}


def test_clean_and_bad_rows_come_from_rows_judged_once(spark):
    for part in quarantine_table(raw_of(spark, dirty_frames()), "order_items_dataset"):
        assert part.inputFiles() and all("/judged-order_items_dataset-" in path for path in part.inputFiles())
