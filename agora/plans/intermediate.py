"""Intermediate models: order roll-ups, customer measures, RFM, scorecards.

Design notes for scale:

- Everything that is keyed by order (item totals, payment totals, review
  statistics, the latest review) is aggregated *before* it is joined, so joins
  never fan out and every join on ``order_id`` meets inputs already hashed on
  ``order_id``.
- The customer roll-up counts every review of an order, so an order with two
  reviews contributes its value twice. Instead of materializing that fan-out,
  each order carries the number of review rows it stands for and the sums are
  weighted by it; the results are identical and the join stays one-to-one.
- Roll-ups to hot keys (the platform's own store, a best-selling product, the
  group of orders without a buyer row) use only algebraic aggregates, which
  Spark combines on the map side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.columns import calendar_days, cents, mean_money, money, pct_half_up, ratio, sum_money
from agora.functions.rules import (
    customer_tier,
    greatest_payment_label,
    performance_tier,
    review_tier,
    rfm_segment,
    sales_tier,
)
from agora.operators.ranking import exact_ntiles, latest_per_key

DEFAULT_AS_OF = dt.date(2018, 8, 31)


# --------------------------------------------------------------------------- #
# Order-level roll-ups
# --------------------------------------------------------------------------- #
def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: value (price + freight), items value, freight, item and distinct counts.

    An order has few items, so its products and sellers are collected: two
    distinct counts would send every item three times.
    """
    return items.groupBy("order_id").agg(
        money(F.sum(cents("item_price") + cents("freight_price"))).alias("order_value"),
        sum_money("item_price").alias("items_value"),
        sum_money("freight_price").alias("freight_value"),
        F.count(F.lit(1)).alias("items_count"),
        F.size(F.collect_set("product_id")).cast("long").alias("unique_products"),
        F.size(F.collect_set("seller_id")).cast("long").alias("unique_sellers"),
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: amount paid, payment rows, most installments and the greatest label."""
    return payments.groupBy("order_id").agg(
        sum_money("payment_value").alias("total_paid"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max("payment_installments").alias("max_installments"),
        greatest_payment_label("payment_type_clean").alias("primary_payment_type"),
    )


def latest_review(reviews: DataFrame) -> DataFrame:
    """The newest review of each order (creation time, then greatest review id)."""
    return latest_per_key(
        reviews,
        "order_id",
        order=["created_at", "review_id"],
        values=["review_score", "sentiment", "has_comment"],
    )


def order_review_stats(reviews: DataFrame) -> DataFrame:
    """Per order: review rows, score sum and count, negative (<= 2) and positive (>= 4) rows."""
    s = F.col("review_score")
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.sum(s).alias("score_sum"),
        F.count(s).alias("score_n"),
        F.count(F.when(s <= 2, 1)).alias("negative_n"),
        F.count(F.when(s >= 4, 1)).alias("positive_n"),
    )


def delivered_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items of orders whose status is exactly ``delivered``, with the order's milestones."""
    delivered = orders.where(F.col("order_status") == "delivered").select(
        "order_id",
        "purchased_at",
        "customer_delivered_at",
        "estimated_delivery_date",
        "delivery_delay_days",
        "is_late_delivery",
    )
    return items.join(delivered, "order_id", "inner")


# --------------------------------------------------------------------------- #
# Customers
# --------------------------------------------------------------------------- #
def order_enriched(orders: DataFrame, customers: DataFrame, item_totals: DataFrame,
                   review_stats: DataFrame) -> DataFrame:
    """One row per order with its person, totals and review statistics.

    ``review_rows`` is how many rows the order stands for when joined to every
    one of its reviews (at least one).
    """
    people = customers.select("customer_id", "customer_unique_id", F.col("state").alias("customer_state"))
    return (
        orders.join(item_totals, "order_id", "left")
        .join(review_stats, "order_id", "left")
        .join(people, "customer_id", "left")
        .select(
            "order_id",
            "customer_unique_id",
            "customer_state",
            "order_status",
            "purchased_at",
            "delivery_delay_days",
            "is_late_delivery",
            F.coalesce(cents("order_value"), F.lit(0)).alias("order_value_cents"),
            F.coalesce(cents("freight_value"), F.lit(0)).alias("freight_cents"),
            F.greatest(F.coalesce("review_rows", F.lit(0)), F.lit(1)).alias("rows"),
            F.coalesce("score_sum", F.lit(0)).alias("score_sum"),
            F.coalesce("score_n", F.lit(0)).alias("score_n"),
            F.coalesce("negative_n", F.lit(0)).alias("negative_n"),
            F.coalesce("positive_n", F.lit(0)).alias("positive_n"),
        )
    )


def customer_order_measures(enriched: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per person: lifetime orders, delivered spend, delivery and review measures, recency.

    Orders without a buyer row form one row with a NULL person. Sums over
    delivered rows count an order once per review, as the warehouse always has.
    """
    delivered = F.col("order_status") == "delivered"
    rows = F.col("rows")
    d_rows = F.when(delivered, rows)
    dated = delivered & F.col("delivery_delay_days").isNotNull()
    revenue_cents = F.sum(F.when(delivered, F.col("order_value_cents") * rows))
    return enriched.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(delivered, 1)).alias("delivered_orders"),
        F.count(F.when(F.col("order_status") == "canceled", 1)).alias("canceled_orders"),
        money(F.coalesce(revenue_cents, F.lit(0))).alias("total_revenue"),
        (ratio(revenue_cents, F.sum(d_rows)) / F.lit(100.0)).alias("avg_order_value"),
        money(F.max(F.when(delivered, F.col("order_value_cents")))).alias("max_order_value"),
        money(F.coalesce(F.sum(F.when(delivered, F.col("freight_cents") * rows)), F.lit(0))).alias("total_freight_paid"),
        ratio(F.sum(F.when(dated, F.col("delivery_delay_days") * rows)), F.sum(F.when(dated, rows))).alias(
            "avg_delivery_delay_days"
        ),
        F.coalesce(F.sum(F.when(F.col("is_late_delivery"), rows)), F.lit(0)).cast("long").alias("late_deliveries"),
        ratio(F.sum("score_sum"), F.sum("score_n")).alias("avg_review_score"),
        F.sum("negative_n").cast("long").alias("negative_reviews"),
        F.sum("positive_n").cast("long").alias("positive_reviews"),
        F.datediff(F.lit(as_of), F.to_date(F.max("purchased_at"))).cast("long").alias("days_since_last_order"),
        F.min("purchased_at").alias("first_order_date"),
        F.max("purchased_at").alias("last_order_date"),
        F.max("customer_state").alias("customer_state"),
    )


RFM_COLUMNS = ("recency_score", "frequency_score", "monetary_score", "rfm_score", "rfm_string", "customer_segment",
               "customer_tier")


def score_customers(measures: DataFrame) -> DataFrame:
    """The customer measures with RFM scores, segment and tier attached (NULL when unscored).

    People with positive delivered revenue are ranked ascending on each metric,
    ties broken by person id, and cut into five buckets whose sizes differ by
    at most one, larger buckets first (SQL ``ntile(5)``). Recency scores
    ``6 - bucket`` so that recent buyers score high. The people who start a
    bucket are found right away; the returned plan only compares with them.
    """
    scored = F.col("customer_unique_id").isNotNull() & (F.col("total_revenue") > 0)
    tiles = exact_ntiles(
        measures,
        [
            ("_r", ["days_since_last_order", "customer_unique_id"]),
            ("_f", ["total_orders", "customer_unique_id"]),
            ("_m", ["total_revenue", "customer_unique_id"]),
        ],
        5,
        where=scored,
    )
    r, f, m = (6 - F.col("_r")).cast("long"), F.col("_f"), F.col("_m")
    total = r + f + m
    is_scored = F.col("_r").isNotNull()
    return tiles.select(
        *measures.columns,
        r.alias("recency_score"),
        f.alias("frequency_score"),
        m.alias("monetary_score"),
        total.alias("rfm_score"),
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_string"),
        F.when(is_scored, rfm_segment(r, f, m)).alias("customer_segment"),
        F.when(is_scored, customer_tier(total)).alias("customer_tier"),
    )


def with_scores(measures: DataFrame, rfm: DataFrame) -> DataFrame:
    """What ``score_customers`` returns, from the measures and the finished RFM model."""
    return measures.join(rfm.select("customer_unique_id", *RFM_COLUMNS), "customer_unique_id", "left").select(
        *measures.columns, *RFM_COLUMNS)


def rfm_scores(scores: DataFrame) -> DataFrame:
    """The scored people of ``score_customers`` in the RFM model's shape."""
    return scores.where(F.col("recency_score").isNotNull()).select(
        "customer_unique_id",
        F.col("days_since_last_order").alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.col("total_revenue").alias("monetary_value"),
        *RFM_COLUMNS,
    )


def representative_customer(customers: DataFrame) -> DataFrame:
    """One address per person: the buyer row with the greatest ``customer_id``."""
    return latest_per_key(
        customers.where(F.col("customer_unique_id").isNotNull()),
        "customer_unique_id",
        order=["customer_id"],
        values=["city", "state", "zip_code_prefix"],
    )


# --------------------------------------------------------------------------- #
# Products and sellers
# --------------------------------------------------------------------------- #
def _review_measures_by(items: DataFrame, review_stats: DataFrame, key: str) -> DataFrame:
    """Review measures per ``key`` where each review of an order counts once per item.

    Reviews are first reduced to one row per order, so the join to items is
    many-to-one and the product or seller roll-up sums per-order statistics.
    """
    joined = items.select("order_id", key).join(review_stats, "order_id", "inner")
    return joined.groupBy(key).agg(
        F.sum("review_rows").cast("long").alias("review_count"),
        ratio(F.sum("score_sum"), F.sum("score_n")).alias("avg_review_score"),
        F.sum("positive_n").cast("long").alias("positive_reviews"),
        F.sum("negative_n").cast("long").alias("negative_reviews"),
    )


def _first_of_order(key: str) -> Column:
    """Whether an item is the first of its order with this ``key``; the orders of a key are as many as such items.

    Items joined to their orders lie together already, so this needs no shuffle, unlike a second distinct count.
    """
    return F.row_number().over(Window.partitionBy("order_id", key).orderBy("order_id")) == 1


def product_sales(delivered: DataFrame) -> DataFrame:
    """Per product over delivered items: orders, items, revenue, prices, sellers, market days."""
    return delivered.withColumn("_new_order", _first_of_order("product_id")).groupBy("product_id").agg(
        F.count_if("_new_order").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items_sold"),
        sum_money("total_price").alias("total_revenue"),
        sum_money("item_price").alias("total_items_revenue"),
        sum_money("freight_price").alias("total_freight_revenue"),
        mean_money("item_price").alias("avg_item_price"),
        mean_money("freight_price").alias("avg_freight_price"),
        mean_money("total_price").alias("avg_total_price"),
        F.countDistinct("seller_id").alias("unique_sellers"),
        F.min("shipping_limit_date").alias("first_sale_date"),
        F.max("shipping_limit_date").alias("last_sale_date"),
    ).withColumn("days_on_market", calendar_days("last_sale_date", "first_sale_date"))


def int_product_performance(products: DataFrame, items: DataFrame, orders: DataFrame,
                            review_stats: DataFrame) -> DataFrame:
    """Scorecard for every product: delivered sales, reviews, sales and review tiers."""
    sales = product_sales(delivered_items(items, orders))
    reviews = _review_measures_by(items, review_stats, "product_id")
    p = products.join(sales, "product_id", "left").join(reviews, "product_id", "left")
    zero = F.lit(0)
    revenue = F.coalesce("total_revenue", F.lit(0.0))
    return p.select(
        "product_id",
        "category_english",
        "category_portuguese",
        "weight_grams",
        "volume_cubic_cm",
        "photos_qty",
        "is_missing_category",
        F.coalesce("total_orders", zero).cast("long").alias("total_orders"),
        F.coalesce("total_items_sold", zero).cast("long").alias("total_items_sold"),
        revenue.alias("total_revenue"),
        F.coalesce("avg_item_price", F.lit(0.0)).alias("avg_item_price"),
        F.coalesce("unique_sellers", zero).cast("long").alias("unique_sellers"),
        "days_on_market",
        "avg_review_score",
        F.coalesce("review_count", zero).cast("long").alias("review_count"),
        F.coalesce("positive_reviews", zero).cast("long").alias("positive_reviews"),
        F.coalesce("negative_reviews", zero).cast("long").alias("negative_reviews"),
        sales_tier(revenue).alias("sales_tier"),
        review_tier("avg_review_score").alias("review_tier"),
    )


def seller_sales(delivered: DataFrame) -> DataFrame:
    """Per seller over delivered items: orders, items, revenue, delivery punctuality, activity."""
    late = F.col("is_late_delivery")
    return delivered.withColumn("_new_order", _first_of_order("seller_id")).groupBy("seller_id").agg(
        F.count_if("_new_order").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items_sold"),
        sum_money("total_price").alias("total_revenue"),
        mean_money("item_price").alias("avg_item_price"),
        F.countDistinct("product_id").alias("unique_products"),
        F.avg("delivery_delay_days").alias("avg_delivery_delay_days"),
        F.count(F.when(late, 1)).alias("late_deliveries"),
        F.count(F.when(~late, 1)).alias("on_time_deliveries"),
        F.min("purchased_at").alias("first_sale_date"),
        F.max("purchased_at").alias("last_sale_date"),
    ).withColumn("days_active", calendar_days("last_sale_date", "first_sale_date"))


def int_seller_performance(sellers: DataFrame, items: DataFrame, orders: DataFrame,
                           review_stats: DataFrame) -> DataFrame:
    """Scorecard for every seller: delivered sales, punctuality, reviews and tiers."""
    sales = seller_sales(delivered_items(items, orders))
    reviews = _review_measures_by(items, review_stats, "seller_id")
    s = sellers.join(sales, "seller_id", "left").join(reviews, "seller_id", "left")
    zero = F.lit(0)
    revenue = F.coalesce("total_revenue", F.lit(0.0))
    on_time = F.coalesce("on_time_deliveries", zero)
    late = F.coalesce("late_deliveries", zero)
    return s.select(
        "seller_id",
        "city",
        "state",
        "days_active",
        "avg_delivery_delay_days",
        "avg_review_score",
        F.coalesce("total_orders", zero).cast("long").alias("total_orders"),
        F.coalesce("total_items_sold", zero).cast("long").alias("total_items_sold"),
        revenue.alias("total_revenue"),
        F.coalesce("avg_item_price", F.lit(0.0)).alias("avg_item_price"),
        F.coalesce("unique_products", zero).cast("long").alias("unique_products"),
        late.cast("long").alias("late_deliveries"),
        on_time.cast("long").alias("on_time_deliveries"),
        pct_half_up(on_time, on_time + late).alias("on_time_delivery_pct"),
        F.coalesce("review_count", zero).cast("long").alias("review_count"),
        F.coalesce("positive_reviews", zero).cast("long").alias("positive_reviews"),
        F.coalesce("negative_reviews", zero).cast("long").alias("negative_reviews"),
        performance_tier(revenue).alias("performance_tier"),
        review_tier("avg_review_score").alias("review_tier"),
    )
