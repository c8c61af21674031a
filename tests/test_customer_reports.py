"""Churn by hand, its laws, phrases of complaints, date rules and the demand forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agora import jobs
from agora.functions.columns import ntz_literal
from agora.plans.churn import monthly_churn
from agora.plans.complaints import complaint_phrases
from agora.plans.date_rules import DATE_RULES
from agora.plans.demand import FIRST_WEEK, category_demand_forecast
from agora.plans.warehouse import warehouse


def test_customers_are_lost_after_ninety_days_and_won_back(spark):
    # Made-up purchases: one person returns after a long time, one on day 90, one only once.
    bought = [("a", "2018-01-31"), ("a", "2018-07-01"), ("b", "2018-01-01"), ("b", "2018-04-01"), ("c", "2018-04-30")]
    orders = spark.createDataFrame([(f"{who}{n}", day) for n, (who, day) in enumerate(bought)], "customer_id string, day string")
    customers = orders.select("customer_id", F.substring("customer_id", 1, 1).alias("customer_unique_id"))
    found = monthly_churn(orders.select("customer_id", F.to_timestamp_ntz("day").alias("purchased_at")), customers)
    assert [tuple(row)[1:6] for row in found.orderBy("month").collect()] == [
        (2, 0, 2, 0, 0), (2, 0, 0, 0, 0), (2, 0, 0, 0, 0), (3, 0, 1, 0, 0), (2, 1, 0, 1, 0), (2, 1, 0, 0, 0),
        (1, 2, 0, 2, 1)]
    with pytest.raises(ValueError, match="31 days"):
        monthly_churn(orders, customers, idle_days=30)


def test_churn_adds_up_and_later_purchases_leave_earlier_months_alone(spark, sf001):
    wh = warehouse(spark, sf001)
    rows = jobs.monthly_churn(spark, sf001).orderBy("month").collect()
    for before, now in zip(rows, rows[1:]):
        assert now.active_customers == (before.active_customers + now.new_customers + now.won_back_customers
                                        - now.lost_customers)
    early = wh.stg_orders.where(F.col("purchased_at") < ntz_literal(dt.datetime(2018, 1, 1)))
    found = monthly_churn(early, wh.stg_customers).orderBy("month").collect()
    assert found == rows[:len(found)]


def test_date_failures_are_stored_with_a_count_for_every_rule(spark, sf001):
    found = {row.rule: row["count"] for row in jobs.date_order_tests(spark, sf001).groupBy("rule").count().collect()}
    counts = {row.rule: row.failing_orders for row in spark.table("test_results.date_order_counts").collect()}
    assert counts == {rule: found.get(rule, 0) for rule, _, _ in DATE_RULES} and sum(counts.values()) > 0


def test_case_and_characters_between_words_do_not_matter(spark, sf001):
    wh = warehouse(spark, sf001)
    rows = wh.stg_order_reviews, wh.stg_order_items, wh.stg_products
    plain = complaint_phrases(*rows)
    changed = rows[0].withColumn("review_comment_message", F.concat(
        F.lit("*"), F.regexp_replace(F.upper("review_comment_message"), " ", " -\n\t"), F.lit("!")))
    loud = complaint_phrases(changed, *rows[1:])
    assert plain.count() > 0 and plain.exceptAll(loud).isEmpty() and loud.exceptAll(plain).isEmpty()


def test_forecast_beats_repeating_the_last_week_and_knows_no_later_order(spark, sf001):
    wh = warehouse(spark, sf001)
    found = category_demand_forecast(wh.stg_orders, wh.stg_order_items, wh.stg_products).collect()
    categories = wh.stg_products.select("category_english").distinct().count()
    assert len(found) == 8 * categories == len({(row.category_english, row.week) for row in found})
    sold = (wh.stg_order_items.join(wh.stg_orders, "order_id").join(wh.stg_products, "product_id")
            .groupBy("category_english", F.to_date(F.date_trunc("week", "purchased_at")).alias("week")).count())
    items = {(row.category_english, row.week): row["count"] for row in sold.collect()}
    assert all(row.actual_items == items.get((row.category_english, row.week), 0) for row in found)
    last = FIRST_WEEK - dt.timedelta(weeks=1)
    repeated = sum((items.get((row.category_english, last), 0) - row.actual_items) ** 2 for row in found)
    assert sum((row.predicted_items - row.actual_items) ** 2 for row in found) <= 0.9 * repeated
    # Orders from the first forecast week on move to another day.
    moved = wh.stg_orders.withColumn("purchased_at", F.when(
        F.col("purchased_at") >= ntz_literal(dt.datetime(2018, 7, 2)), ntz_literal(dt.datetime(2018, 7, 20))).otherwise(
        F.col("purchased_at")))
    again = category_demand_forecast(moved, wh.stg_order_items, wh.stg_products).collect()
    # Sums of doubles depend on the order of rows in their last digits.
    assert {(row.category_english, row.week): pytest.approx(row.predicted_items) for row in again} == {
        (row.category_english, row.week): row.predicted_items for row in found}
