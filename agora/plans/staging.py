"""Staging models: rename, derive and deduplicate each raw export.

Every staging model except ``stg_geolocation`` has one row per distinct raw
row. Deduplication is a whole-row ``distinct()``: a hash aggregate whose
map-side partial step collapses copies before they cross the network, so even
one row repeated a billion times stays cheap. (Rows sharing a natural key are
exact copies, so this also leaves one row per key.) Exports whose rows are
guaranteed never to repeat skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.columns import calendar_days, cents, money
from agora.functions.rules import has_text, payment_label, sentiment


# Exports whose rows never repeat (their key, or their whole row, is unique by
# the source's guarantee); staging them needs no deduplication shuffle.
NEVER_REPEATED = frozenset(
    {"customers_dataset", "products_dataset", "sellers_dataset", "category_translation", "order_reviews_dataset"}
)


def distinct_rows(df: DataFrame, table: str, *, trust_uniqueness: bool = True) -> DataFrame:
    """One row per distinct raw row of ``table``.

    Tables guaranteed free of repeated rows pass through unchanged unless
    ``trust_uniqueness`` is false.
    """
    if trust_uniqueness and table in NEVER_REPEATED:
        return df
    return df.distinct()


def stg_customers(customers: DataFrame) -> DataFrame:
    return distinct_rows(customers, "customers_dataset").select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    return distinct_rows(sellers, "sellers_dataset").select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with renamed milestones, delivery delay in calendar days and a late flag.

    ``delivery_delay_days`` is negative when early and NULL when either date is
    missing; ``is_late_delivery`` is false, never NULL, when unknown. Any status
    qualifies.
    """
    delay = calendar_days("order_delivered_customer_date", "order_estimated_delivery_date")
    return distinct_rows(orders, "orders_dataset").select(
        "order_id",
        "customer_id",
        "order_status",
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_approved_at").alias("approved_at"),
        F.col("order_delivered_carrier_date").alias("carrier_delivered_at"),
        F.col("order_delivered_customer_date").alias("customer_delivered_at"),
        F.col("order_estimated_delivery_date").alias("estimated_delivery_date"),
        delay.alias("delivery_delay_days"),
        F.coalesce(delay > 0, F.lit(False)).alias("is_late_delivery"),
    )


def stg_order_items(order_items: DataFrame) -> DataFrame:
    return distinct_rows(order_items, "order_items_dataset").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        F.col("price").alias("item_price"),
        F.col("freight_value").alias("freight_price"),
        money(cents("price") + cents("freight_value")).alias("total_price"),
    )


def stg_order_payments(order_payments: DataFrame) -> DataFrame:
    return distinct_rows(order_payments, "order_payments_dataset").select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        payment_label("payment_type").alias("payment_type_clean"),
    )


def stg_order_reviews(order_reviews: DataFrame) -> DataFrame:
    """Reviews with renamed timestamps, a written-comment flag and a sentiment label.

    A review that covers several orders keeps one row per order.
    """
    return distinct_rows(order_reviews, "order_reviews_dataset").select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        F.col("review_creation_date").alias("created_at"),
        F.col("review_answer_timestamp").alias("answered_at"),
        has_text("review_comment_message").alias("has_comment"),
        sentiment("review_score").alias("sentiment"),
    )


def stg_products(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Products with the English category (``Unknown`` when untranslated) and volume.

    ``is_missing_category`` flags only a NULL source category; a category
    without translation becomes ``Unknown`` but is not flagged. The translation
    table has one row per category, so the join never fans out; the planner
    broadcasts it when its measured size is under the broadcast threshold.
    """
    translation = distinct_rows(category_translation, "category_translation").select(
        F.col("product_category_name").alias("_category"),
        F.col("product_category_name_english").alias("_english"),
    )
    p = distinct_rows(products, "products_dataset")
    joined = p.join(translation, p["product_category_name"] == translation["_category"], "left")
    return joined.select(
        "product_id",
        F.col("product_category_name").alias("category_portuguese"),
        F.coalesce(F.col("_english"), F.lit("Unknown")).alias("category_english"),
        F.col("product_name_lenght").alias("name_length"),
        F.col("product_description_lenght").alias("description_length"),
        F.col("product_photos_qty").alias("photos_qty"),
        F.col("product_weight_g").alias("weight_grams"),
        F.col("product_length_cm").alias("length_cm"),
        F.col("product_height_cm").alias("height_cm"),
        F.col("product_width_cm").alias("width_cm"),
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).alias("volume_cubic_cm"),
        F.col("product_category_name").isNull().alias("is_missing_category"),
    )


def stg_geolocation(geolocation: DataFrame) -> DataFrame:
    """One averaged coordinate per (zip prefix, city spelling, state).

    Repeated rows all count as separate readings and outlying points are kept.
    A zip prefix may appear under several city spellings, so it is not a key.
    """
    return geolocation.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    ).agg(
        F.avg("geolocation_lat").alias("latitude"),
        F.avg("geolocation_lng").alias("longitude"),
        F.count(F.lit(1)).alias("coordinate_count"),
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per zip prefix over all its points and spellings."""
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.avg("geolocation_lat").alias("latitude"),
        F.avg("geolocation_lng").alias("longitude"),
    )
