"""Plan shape and result properties: pruning, pushdown, no Python UDFs or Cartesian products,
results independent of the partition count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agora import jobs
from agora.plans.warehouse import Warehouse, warehouse
from agora.sources.raw import load_raw

PLANNED = ["fct_orders_build", "dim_customers_build", "dim_products_build", "dim_sellers_build", "kpi_overview",
           "category_kpis", "business_summary", "product_co_purchase", "near_duplicate_reviews",
           "seller_customer_distance", "monthly_payments", "orphan_profile"]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_and_no_cartesian_product(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    df = jobs.monthly_delivered(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan
    assert "ReadSchema: struct<order_status:string,order_purchase_timestamp:timestamp_ntz>" in plan


def test_unused_lookups_are_pruned(spark, sf001):
    plan = executed_plan(jobs.monthly_trend(spark, sf001))
    assert "order_reviews_dataset" not in plan and "order_payments_dataset" not in plan


def test_results_do_not_depend_on_partition_count(spark, sf001):
    def snapshot():
        wh = warehouse(spark, sf001)
        return (sorted(tuple(r) for r in wh.int_rfm_scores.collect()),
                sorted(tuple(r) for r in wh.fct_orders.drop("created_at").collect()))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_fact_invariants(spark, sf001):
    wh = warehouse(spark, sf001)
    assert wh.fct_orders.count() == wh.fct_orders.select("order_key").distinct().count()
    orders_total = wh.fct_orders.agg(F.sum(F.round(F.col("order_value") * 100))).first()[0]
    known = wh.stg_order_items.join(wh.stg_orders.select("order_id"), "order_id", "left_semi")
    items_total = known.agg(F.sum(F.round(F.col("total_price") * 100))).first()[0]
    facts_total = wh.fct_order_items.agg(F.sum(F.round(F.col("total_price") * 100))).first()[0]
    assert orders_total == items_total == facts_total


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    names = ["stg_orders", "monthly_trend", "review_answer_lag", "purchase_sessions", "date_floor_counts",
             "delivery_performance_by_state", "customer_order_measures"]

    def key(row):
        return tuple((v is None, str(v)) for v in row)

    def snapshot():
        return {n: sorted(map(tuple, getattr(jobs, n)(spark, sf001).collect()), key=key) for n in names}

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other


def test_ranked_people_read_saved_measures(spark, sf001):
    scores = Warehouse(load_raw(spark, sf001)).customer_scores
    assert scores.inputFiles() and all("/customer-measures-" in path for path in scores.inputFiles())


def test_warehouse_is_planned_again_when_saved_files_are_gone(spark, sf001):
    first = warehouse(spark, sf001)
    assert first.dim_customers.columns and warehouse(spark, sf001) is first
    first._saved_files = [path + "-gone" for path in first._saved_files]
    assert warehouse(spark, sf001) is not first
