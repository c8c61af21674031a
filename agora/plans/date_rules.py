"""Business rules on the order of an order's dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.columns import calendar_days

#: Rule, the date that comes first, and the date that must not lie on an earlier day.
DATE_RULES = (
    ("approval_before_purchase", "purchased_at", "approved_at"),
    ("carrier_before_approval", "approved_at", "carrier_delivered_at"),
    ("delivery_before_carrier", "carrier_delivered_at", "customer_delivered_at"),
    ("delivery_before_purchase", "purchased_at", "customer_delivered_at"),
    ("estimate_before_purchase", "purchased_at", "estimated_delivery_date"),
    ("review_before_purchase", "purchased_at", "first_review_at"),
)


def date_order_failures(stg_orders: DataFrame, stg_order_reviews: DataFrame) -> DataFrame:
    """One row per order and rule of ``DATE_RULES`` that it breaks; a missing date breaks none."""
    reviewed = stg_order_reviews.groupBy("order_id").agg(F.min("created_at").alias("first_review_at"))
    pairs = F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.to_date(first).alias("first_date"), F.to_date(second).alias("second_date"))
        for rule, first, second in DATE_RULES))
    return (
        stg_orders.join(reviewed, "order_id", "left")
        .select(F.col("order_id").alias("order_key"), "order_status", F.inline(pairs))
        .where(F.col("second_date") < F.col("first_date"))
        .select("order_key", "rule", "order_status", "first_date", "second_date",
                calendar_days("first_date", "second_date").alias("days_early")))


def failures_per_rule(failures: DataFrame) -> DataFrame:
    """The number of orders that break each rule, 0 included: ``rule, failing_orders``."""
    counts = (F.count_if(F.col("rule") == rule) for rule, _, _ in DATE_RULES)
    return failures.agg(F.array(*(
        F.struct(F.lit(rule).alias("rule"), count.alias("failing_orders"))
        for (rule, _, _), count in zip(DATE_RULES, counts, strict=True))).alias("rules")).select(F.inline("rules"))
