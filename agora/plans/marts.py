"""Star-schema marts: three dimensions and two facts on natural keys.

Each mart ends with ``created_at``, the build time (``current_timestamp()``
unless a fixed ``built_at`` is passed, which keeps rebuilds comparable).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.columns import calendar_days


def built_at_col(built_at: dt.datetime | None) -> Column:
    if built_at is None:
        return F.current_timestamp().alias("created_at")
    return F.lit(built_at).cast("timestamp").alias("created_at")


def fct_orders(orders: DataFrame, customers: DataFrame, item_totals: DataFrame, payment_totals: DataFrame,
               latest_reviews: DataFrame, built_at: dt.datetime | None = None) -> DataFrame:
    """One row per order of any status, with milestones, timing, totals, latest review and flags.

    Orders without items get zero totals, without payments zero paid and one
    installment; the person (``customer_key``) is NULL without a buyer row.
    """
    people = customers.select(
        "customer_id",
        F.col("customer_unique_id").alias("customer_key"),
        F.col("state").alias("customer_state"),
        F.col("city").alias("customer_city"),
    )
    o = (
        orders.join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .join(latest_reviews, "order_id", "left")
        .join(people, "customer_id", "left")
    )
    zero = F.lit(0)
    zero_money = F.lit(0.0)
    return o.select(
        F.col("order_id").alias("order_key"),
        "customer_key",
        F.to_date("purchased_at").alias("order_date_key"),
        "order_status",
        "purchased_at",
        "approved_at",
        "carrier_delivered_at",
        "customer_delivered_at",
        "estimated_delivery_date",
        "delivery_delay_days",
        "is_late_delivery",
        "primary_payment_type",
        "review_score",
        "sentiment",
        "has_comment",
        "customer_state",
        "customer_city",
        calendar_days("carrier_delivered_at", "purchased_at").alias("days_to_carrier"),
        calendar_days("customer_delivered_at", "carrier_delivered_at").alias("days_in_transit"),
        calendar_days("customer_delivered_at", "purchased_at").alias("days_to_customer"),
        F.coalesce("order_value", zero_money).alias("order_value"),
        F.coalesce("items_value", zero_money).alias("items_value"),
        F.coalesce("freight_value", zero_money).alias("freight_value"),
        F.coalesce("total_paid", zero_money).alias("total_paid"),
        F.coalesce("payment_count", zero).cast("long").alias("payment_count"),
        F.coalesce("max_installments", F.lit(1)).cast("long").alias("max_installments"),
        F.coalesce("items_count", zero).cast("long").alias("items_count"),
        F.coalesce("unique_products", zero).cast("long").alias("unique_products"),
        F.coalesce("unique_sellers", zero).cast("long").alias("unique_sellers"),
        (F.col("order_status") == "delivered").alias("is_delivered"),
        (F.col("order_status") == "canceled").alias("is_canceled"),
        (F.coalesce("unique_sellers", zero) > 1).alias("is_multi_seller"),
        built_at_col(built_at),
    )


def fct_order_items(items: DataFrame, orders: DataFrame, customers: DataFrame,
                    built_at: dt.datetime | None = None) -> DataFrame:
    """One row per item of a known order, keyed ``<order_id>-<order_item_id>``.

    Items of unknown orders are dropped; items of orders without a buyer row
    keep a NULL ``customer_key``. Unknown products and sellers keep their keys.
    """
    order_ctx = orders.select(
        "order_id", "customer_id", "order_status", "purchased_at", "customer_delivered_at"
    )
    people = customers.select(
        "customer_id", F.col("customer_unique_id").alias("customer_key"), F.col("state").alias("customer_state")
    )
    i = items.join(order_ctx, "order_id", "inner").join(people, "customer_id", "left")
    return i.select(
        F.concat(F.col("order_id"), F.lit("-"), F.col("order_item_id").cast("string")).alias("order_item_key"),
        F.col("order_id").alias("order_key"),
        "customer_key",
        F.col("product_id").alias("product_key"),
        F.col("seller_id").alias("seller_key"),
        F.to_date("purchased_at").alias("order_date_key"),
        F.col("order_item_id").alias("item_sequence"),
        "item_price",
        "freight_price",
        "total_price",
        "shipping_limit_date",
        "order_status",
        "purchased_at",
        "customer_delivered_at",
        "customer_state",
        (F.col("order_status") == "delivered").alias("is_delivered"),
        built_at_col(built_at),
    )


def fct_reviews(reviews: DataFrame, orders: DataFrame, customers: DataFrame,
                built_at: dt.datetime | None = None) -> DataFrame:
    """One row per review of a known order, with its buyer, answer time and delivery context.

    ``is_latest`` marks the newest review of each order, ties by the greatest
    id. It comes from a maximum per order, which combines before the shuffle.
    """
    newest = reviews.groupBy("order_id").agg(F.max(F.struct("created_at", "review_id")).alias("newest"))
    people = customers.select("customer_id", F.col("customer_unique_id").alias("customer_key"))
    context = orders.join(people, "customer_id", "left").select(
        "order_id", "customer_key", "order_status", "customer_delivered_at", "is_late_delivery")
    return reviews.join(newest, "order_id").join(context, "order_id").select(
        "review_id",
        F.col("order_id").alias("order_key"),
        "customer_key",
        F.to_date("created_at").alias("review_date_key"),
        "order_status",
        "review_score",
        "sentiment",
        "has_comment",
        F.col("created_at").alias("reviewed_at"),
        "answered_at",
        calendar_days("answered_at", "created_at").alias("days_to_answer"),
        calendar_days("created_at", "customer_delivered_at").alias("days_after_delivery"),
        "is_late_delivery",
        (F.struct("created_at", "review_id") == F.col("newest")).alias("is_latest"),
        built_at_col(built_at),
    )


def dim_customers(representative: DataFrame, scores: DataFrame, built_at: dt.datetime | None = None) -> DataFrame:
    """One row per person: representative address, lifetime measures, RFM and flags.

    ``scores`` is the customer measures with RFM attached. Measures are NULL
    for people without an order and RFM columns are NULL for people without
    positive delivered revenue; the three flags are never NULL.
    """
    m = scores.where(F.col("customer_unique_id").isNotNull()).drop("customer_state")
    c = representative.join(m, "customer_unique_id", "left")
    false = F.lit(False)
    return c.select(
        F.col("customer_unique_id").alias("customer_key"),
        "city",
        "state",
        "zip_code_prefix",
        "total_orders",
        "delivered_orders",
        "canceled_orders",
        "first_order_date",
        "last_order_date",
        "total_revenue",
        "avg_order_value",
        "max_order_value",
        "total_freight_paid",
        "avg_delivery_delay_days",
        "late_deliveries",
        "avg_review_score",
        "negative_reviews",
        "positive_reviews",
        "recency_score",
        "frequency_score",
        "monetary_score",
        "rfm_score",
        "rfm_string",
        "customer_segment",
        "customer_tier",
        "days_since_last_order",
        F.coalesce(F.col("total_orders") == 1, false).alias("is_one_time_buyer"),
        F.coalesce(F.col("canceled_orders") > 0, false).alias("has_cancellations"),
        F.coalesce(F.col("negative_reviews") > 0, false).alias("has_negative_reviews"),
        built_at_col(built_at),
    )


def dim_products(performance: DataFrame, built_at: dt.datetime | None = None) -> DataFrame:
    """Product scorecard keyed by ``product_key``."""
    return performance.select(
        F.col("product_id").alias("product_key"),
        "category_english",
        "category_portuguese",
        "weight_grams",
        "volume_cubic_cm",
        "photos_qty",
        "total_orders",
        "total_items_sold",
        "total_revenue",
        "avg_item_price",
        "unique_sellers",
        "days_on_market",
        "avg_review_score",
        "review_count",
        "positive_reviews",
        "negative_reviews",
        "sales_tier",
        "review_tier",
        "is_missing_category",
        built_at_col(built_at),
    )


def dim_sellers(performance: DataFrame, built_at: dt.datetime | None = None) -> DataFrame:
    """Seller scorecard keyed by ``seller_key``."""
    return performance.select(
        F.col("seller_id").alias("seller_key"),
        "city",
        "state",
        "total_orders",
        "total_items_sold",
        "total_revenue",
        "avg_item_price",
        "unique_products",
        "days_active",
        "avg_delivery_delay_days",
        "late_deliveries",
        "on_time_deliveries",
        "on_time_delivery_pct",
        "avg_review_score",
        "review_count",
        "positive_reviews",
        "negative_reviews",
        "performance_tier",
        "review_tier",
        built_at_col(built_at),
    )
