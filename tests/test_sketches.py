"""Sketch-based reports stay within their stated error bounds against exact computations."""

from __future__ import annotations

from pyspark.sql import functions as F

from agora import jobs
from agora.plans.warehouse import warehouse


def test_heavy_hitters_within_bounds(spark, sf001):
    items = warehouse(spark, sf001).fct_order_items
    n = items.count()
    exact = {r["product_key"]: r["count"] for r in items.groupBy("product_key").count().collect()}
    got = {r["product_key"]: r["approx_items"] for r in jobs.heavy_hitter_products(spark, sf001).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_monthly_distinct_people_within_five_percent(spark, sf001):
    fct = warehouse(spark, sf001).fct_orders.where(
        (F.col("order_status") == "delivered") & F.col("customer_key").isNotNull())
    exact = {r["month"]: r["n"] for r in fct.groupBy(F.trunc(F.to_date("purchased_at"), "month").alias("month"))
             .agg(F.countDistinct("customer_key").alias("n")).collect()}
    got = {r["month"]: r["approx_customers"] for r in jobs.approx_monthly_customers(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_percentiles_are_values_of_the_right_rank(spark, sf001):
    fct = warehouse(spark, sf001).fct_orders.where(
        (F.col("order_status") == "delivered") & F.col("days_to_customer").isNotNull())
    values = {}
    for r in fct.select("customer_state", "days_to_customer").collect():
        values.setdefault(r[0], []).append(r[1])
    for row in jobs.delivery_time_percentiles(spark, sf001).collect():
        v = sorted(values[row["customer_state"]])
        n = len(v)
        assert row["delivered_orders"] == n
        for q, got in ((0.5, row["p50_days"]), (0.9, row["p90_days"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)
