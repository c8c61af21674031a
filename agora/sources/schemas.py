"""Declared schemas of the nine marketplace exports.

Every column is nullable so that bad rows still load and reach the quality
checks. Column names keep the exports' own spelling, including ``lenght``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _struct(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code_prefix", _S),
    ("customer_city", _S),
    ("customer_state", _S),
)

ORDERS = _struct(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)

ORDER_ITEMS = _struct(
    ("order_id", _S),
    ("order_item_id", _L),
    ("product_id", _S),
    ("seller_id", _S),
    ("shipping_limit_date", _TS),
    ("price", _D),
    ("freight_value", _D),
)

ORDER_PAYMENTS = _struct(
    ("order_id", _S),
    ("payment_sequential", _L),
    ("payment_type", _S),
    ("payment_installments", _L),
    ("payment_value", _D),
)

ORDER_REVIEWS = _struct(
    ("review_id", _S),
    ("order_id", _S),
    ("review_score", _L),
    ("review_comment_title", _S),
    ("review_comment_message", _S),
    ("review_creation_date", _TS),
    ("review_answer_timestamp", _TS),
)

PRODUCTS = _struct(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_name_lenght", _L),
    ("product_description_lenght", _L),
    ("product_photos_qty", _L),
    ("product_weight_g", _L),
    ("product_length_cm", _L),
    ("product_height_cm", _L),
    ("product_width_cm", _L),
)

SELLERS = _struct(
    ("seller_id", _S),
    ("seller_zip_code_prefix", _S),
    ("seller_city", _S),
    ("seller_state", _S),
)

GEOLOCATION = _struct(
    ("geolocation_zip_code_prefix", _S),
    ("geolocation_lat", _D),
    ("geolocation_lng", _D),
    ("geolocation_city", _S),
    ("geolocation_state", _S),
)

CATEGORY_TRANSLATION = _struct(
    ("product_category_name", _S),
    ("product_category_name_english", _S),
)

# Table name (the export's file stem) -> declared schema, in load order.
TABLES: dict[str, T.StructType] = {
    "customers_dataset": CUSTOMERS,
    "orders_dataset": ORDERS,
    "order_items_dataset": ORDER_ITEMS,
    "order_payments_dataset": ORDER_PAYMENTS,
    "order_reviews_dataset": ORDER_REVIEWS,
    "products_dataset": PRODUCTS,
    "sellers_dataset": SELLERS,
    "geolocation_dataset": GEOLOCATION,
    "category_translation": CATEGORY_TRANSLATION,
}

# Natural key of each export. Rows that share a key are exact copies of one
# another, so deduplicating on the key equals deduplicating whole rows while
# shuffling far fewer bytes. Geolocation has no key.
KEYS: dict[str, tuple[str, ...]] = {
    "customers_dataset": ("customer_id",),
    "orders_dataset": ("order_id",),
    "order_items_dataset": ("order_id", "order_item_id"),
    "order_payments_dataset": ("order_id", "payment_sequential"),
    "order_reviews_dataset": ("order_id", "review_id"),
    "products_dataset": ("product_id",),
    "sellers_dataset": ("seller_id",),
    "category_translation": ("product_category_name",),
}
