"""DuckDB statements that state what each query returns, for comparison tests.

They run over the raw exports registered as views under their table names.
They are written independently of the Spark plans, in the most literal form:
whole-row ``DISTINCT`` for deduplication, row-level fan-out joins where the
warehouse defines a measure over joined rows, and SQL ``ntile`` for quintiles.
Money sums are rounded to cents, which is exact for two-decimal amounts.
"""

from __future__ import annotations

# --------------------------------------------------------------------------- #
# Shared common table expressions
# --------------------------------------------------------------------------- #
_CTE = {
    "stg_orders": """
stg_orders AS (
    SELECT order_id, customer_id, order_status,
           order_purchase_timestamp AS purchased_at,
           order_approved_at AS approved_at,
           order_delivered_carrier_date AS carrier_delivered_at,
           order_delivered_customer_date AS customer_delivered_at,
           order_estimated_delivery_date AS estimated_delivery_date,
           datediff('day', CAST(order_estimated_delivery_date AS DATE),
                    CAST(order_delivered_customer_date AS DATE)) AS delivery_delay_days,
           coalesce(CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE),
                    false) AS is_late_delivery
    FROM (SELECT DISTINCT * FROM orders_dataset)
)""",
    "stg_customers": """
stg_customers AS (
    SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code_prefix,
           customer_city AS city, customer_state AS state
    FROM customers_dataset
)""",
    "stg_items": """
stg_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
           price AS item_price, freight_value AS freight_price, round(price + freight_value, 2) AS total_price
    FROM (SELECT DISTINCT * FROM order_items_dataset)
)""",
    "stg_payments": """
stg_payments AS (
    SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
           CASE payment_type WHEN 'credit_card' THEN 'Credit Card' WHEN 'boleto' THEN 'Boleto'
                WHEN 'voucher' THEN 'Voucher' WHEN 'debit_card' THEN 'Debit Card' ELSE 'Other' END
               AS payment_type_clean
    FROM (SELECT DISTINCT * FROM order_payments_dataset)
)""",
    "stg_reviews": r"""
stg_reviews AS (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
           review_creation_date AS created_at, review_answer_timestamp AS answered_at,
           coalesce(regexp_matches(review_comment_message, '[^\p{Zs}]'), false) AS has_comment,
           CASE WHEN review_score >= 4 THEN 'Positive' WHEN review_score = 3 THEN 'Neutral'
                ELSE 'Negative' END AS sentiment
    FROM (SELECT DISTINCT * FROM order_reviews_dataset)
)""",
    "stg_products": """
stg_products AS (
    SELECT p.product_id, p.product_category_name AS category_portuguese,
           coalesce(t.product_category_name_english, 'Unknown') AS category_english,
           p.product_name_lenght AS name_length, p.product_description_lenght AS description_length,
           p.product_photos_qty AS photos_qty, p.product_weight_g AS weight_grams,
           p.product_length_cm AS length_cm, p.product_height_cm AS height_cm, p.product_width_cm AS width_cm,
           p.product_length_cm * p.product_height_cm * p.product_width_cm AS volume_cubic_cm,
           p.product_category_name IS NULL AS is_missing_category
    FROM (SELECT DISTINCT * FROM products_dataset) p
    LEFT JOIN (SELECT DISTINCT * FROM category_translation) t USING (product_category_name)
)""",
    "stg_sellers": """
stg_sellers AS (
    SELECT DISTINCT seller_id, seller_zip_code_prefix AS zip_code_prefix, seller_city AS city,
           seller_state AS state
    FROM sellers_dataset
)""",
    "item_totals": """
item_totals AS (
    SELECT order_id, round(sum(total_price), 2) AS order_value, round(sum(item_price), 2) AS items_value,
           round(sum(freight_price), 2) AS freight_value, count(*) AS items_count,
           count(DISTINCT product_id) AS unique_products, count(DISTINCT seller_id) AS unique_sellers
    FROM stg_items GROUP BY order_id
)""",
    "pay_totals": """
pay_totals AS (
    SELECT order_id, round(sum(payment_value), 2) AS total_paid, count(*) AS payment_count,
           max(payment_installments) AS max_installments, max(payment_type_clean) AS primary_payment_type
    FROM stg_payments GROUP BY order_id
)""",
    "latest_review": """
latest_review AS (
    SELECT order_id, review_score, sentiment, has_comment FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, review_id DESC) AS rn
        FROM stg_reviews) WHERE rn = 1
)""",
    "fct_orders": """
fct_orders AS (
    SELECT o.order_id AS order_key, c.customer_unique_id AS customer_key,
           CAST(o.purchased_at AS DATE) AS order_date_key, o.order_status, o.purchased_at, o.approved_at,
           o.carrier_delivered_at, o.customer_delivered_at, o.estimated_delivery_date, o.delivery_delay_days,
           o.is_late_delivery, p.primary_payment_type, r.review_score, r.sentiment, r.has_comment,
           c.state AS customer_state, c.city AS customer_city,
           datediff('day', CAST(o.purchased_at AS DATE), CAST(o.carrier_delivered_at AS DATE)) AS days_to_carrier,
           datediff('day', CAST(o.carrier_delivered_at AS DATE), CAST(o.customer_delivered_at AS DATE))
               AS days_in_transit,
           datediff('day', CAST(o.purchased_at AS DATE), CAST(o.customer_delivered_at AS DATE)) AS days_to_customer,
           coalesce(t.order_value, 0) AS order_value, coalesce(t.items_value, 0) AS items_value,
           coalesce(t.freight_value, 0) AS freight_value, coalesce(p.total_paid, 0) AS total_paid,
           coalesce(p.payment_count, 0) AS payment_count, coalesce(p.max_installments, 1) AS max_installments,
           coalesce(t.items_count, 0) AS items_count, coalesce(t.unique_products, 0) AS unique_products,
           coalesce(t.unique_sellers, 0) AS unique_sellers,
           o.order_status = 'delivered' AS is_delivered, o.order_status = 'canceled' AS is_canceled,
           coalesce(t.unique_sellers, 0) > 1 AS is_multi_seller,
           CAST(current_timestamp AS TIMESTAMP) AS created_at
    FROM stg_orders o
    LEFT JOIN item_totals t ON t.order_id = o.order_id
    LEFT JOIN pay_totals p ON p.order_id = o.order_id
    LEFT JOIN latest_review r ON r.order_id = o.order_id
    LEFT JOIN stg_customers c ON c.customer_id = o.customer_id
)""",
    "zip_centroids": """
zip_centroids AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
    FROM geolocation_dataset GROUP BY 1
)""",
    "fct_order_items": """
fct_order_items AS (
    SELECT i.order_id || '-' || CAST(i.order_item_id AS VARCHAR) AS order_item_key, i.order_id AS order_key,
           c.customer_unique_id AS customer_key, i.product_id AS product_key, i.seller_id AS seller_key,
           CAST(o.purchased_at AS DATE) AS order_date_key, i.order_item_id AS item_sequence, i.item_price,
           i.freight_price, i.total_price, i.shipping_limit_date, o.order_status, o.purchased_at,
           o.customer_delivered_at, c.state AS customer_state, o.order_status = 'delivered' AS is_delivered,
           CAST(current_timestamp AS TIMESTAMP) AS created_at
    FROM stg_items i
    JOIN stg_orders o ON o.order_id = i.order_id
    LEFT JOIN stg_customers c ON c.customer_id = o.customer_id
)""",
    "measures": """
enriched AS (
    SELECT o.order_id, c.customer_unique_id, c.state AS customer_state, o.order_status, o.purchased_at,
           o.delivery_delay_days, o.is_late_delivery, coalesce(t.order_value, 0) AS order_value,
           coalesce(t.freight_value, 0) AS freight_value, r.review_score
    FROM stg_orders o
    LEFT JOIN stg_customers c ON c.customer_id = o.customer_id
    LEFT JOIN item_totals t ON t.order_id = o.order_id
    LEFT JOIN stg_reviews r ON r.order_id = o.order_id
),
measures AS (
    SELECT customer_unique_id,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT CASE WHEN order_status = 'delivered' THEN order_id END) AS delivered_orders,
           count(DISTINCT CASE WHEN order_status = 'canceled' THEN order_id END) AS canceled_orders,
           round(coalesce(sum(CASE WHEN order_status = 'delivered' THEN order_value END), 0), 2) AS total_revenue,
           avg(CASE WHEN order_status = 'delivered' THEN order_value END) AS avg_order_value,
           max(CASE WHEN order_status = 'delivered' THEN order_value END) AS max_order_value,
           round(coalesce(sum(CASE WHEN order_status = 'delivered' THEN freight_value END), 0), 2)
               AS total_freight_paid,
           avg(CASE WHEN order_status = 'delivered' THEN delivery_delay_days END) AS avg_delivery_delay_days,
           count(CASE WHEN is_late_delivery THEN 1 END) AS late_deliveries,
           avg(review_score) AS avg_review_score,
           count(CASE WHEN review_score <= 2 THEN 1 END) AS negative_reviews,
           count(CASE WHEN review_score >= 4 THEN 1 END) AS positive_reviews,
           datediff('day', CAST(max(purchased_at) AS DATE), DATE '{as_of}') AS days_since_last_order,
           min(purchased_at) AS first_order_date, max(purchased_at) AS last_order_date,
           max(customer_state) AS customer_state
    FROM enriched GROUP BY customer_unique_id
)""",
    "rfm": """
rfm_base AS (
    SELECT customer_unique_id, days_since_last_order AS recency_days, total_orders AS frequency,
           total_revenue AS monetary_value
    FROM measures WHERE customer_unique_id IS NOT NULL AND total_revenue > 0
),
rfm_tiles AS (
    SELECT *, 6 - ntile(5) OVER (ORDER BY recency_days, customer_unique_id) AS recency_score,
           ntile(5) OVER (ORDER BY frequency, customer_unique_id) AS frequency_score,
           ntile(5) OVER (ORDER BY monetary_value, customer_unique_id) AS monetary_score
    FROM rfm_base
),
rfm AS (
    SELECT customer_unique_id, recency_days, frequency, monetary_value, recency_score, frequency_score,
           monetary_score, recency_score + frequency_score + monetary_score AS rfm_score,
           CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR)
               AS rfm_string,
           CASE WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Champions'
                WHEN frequency_score >= 4 AND monetary_score >= 4 THEN 'Loyal Customers'
                WHEN recency_score >= 4 AND frequency_score >= 2 AND monetary_score >= 2 THEN 'Potential Loyalists'
                WHEN recency_score >= 4 THEN 'Recent Customers'
                WHEN recency_score >= 3 AND monetary_score >= 3 THEN 'Promising'
                WHEN recency_score >= 2 AND frequency_score >= 2 AND monetary_score >= 2 THEN 'Need Attention'
                WHEN recency_score <= 2 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'At Risk'
                WHEN recency_score <= 2 AND frequency_score >= 2 THEN 'Hibernating'
                ELSE 'Lost' END AS customer_segment,
           CASE WHEN recency_score + frequency_score + monetary_score >= 12 THEN 'High Value'
                WHEN recency_score + frequency_score + monetary_score >= 8 THEN 'Medium Value'
                ELSE 'Low Value' END AS customer_tier
    FROM rfm_tiles
)""",
    "dim_customers": """
rep AS (
    SELECT customer_unique_id, city, state, zip_code_prefix FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id DESC) AS rn
        FROM stg_customers WHERE customer_unique_id IS NOT NULL) WHERE rn = 1
),
dim_customers AS (
    SELECT r.customer_unique_id AS customer_key, r.city, r.state, r.zip_code_prefix,
           m.total_orders, m.delivered_orders, m.canceled_orders, m.first_order_date, m.last_order_date,
           m.total_revenue, m.avg_order_value, m.max_order_value, m.total_freight_paid,
           m.avg_delivery_delay_days, m.late_deliveries, m.avg_review_score, m.negative_reviews,
           m.positive_reviews, f.recency_score, f.frequency_score, f.monetary_score, f.rfm_score, f.rfm_string,
           f.customer_segment, f.customer_tier, m.days_since_last_order,
           coalesce(m.total_orders = 1, false) AS is_one_time_buyer,
           coalesce(m.canceled_orders > 0, false) AS has_cancellations,
           coalesce(m.negative_reviews > 0, false) AS has_negative_reviews,
           CAST(current_timestamp AS TIMESTAMP) AS created_at
    FROM rep r
    LEFT JOIN measures m ON m.customer_unique_id = r.customer_unique_id
    LEFT JOIN rfm f ON f.customer_unique_id = r.customer_unique_id
)""",
    "delivered_items": """
delivered_items AS (
    SELECT i.*, o.purchased_at, o.delivery_delay_days, o.is_late_delivery
    FROM stg_items i JOIN stg_orders o ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered'
)""",
    "dim_products": """
product_sales AS (
    SELECT product_id, count(DISTINCT order_id) AS total_orders, count(*) AS total_items_sold,
           round(sum(total_price), 2) AS total_revenue, avg(item_price) AS avg_item_price,
           count(DISTINCT seller_id) AS unique_sellers,
           datediff('day', CAST(min(shipping_limit_date) AS DATE), CAST(max(shipping_limit_date) AS DATE))
               AS days_on_market
    FROM delivered_items GROUP BY product_id
),
product_reviews AS (
    SELECT i.product_id, count(*) AS review_count, avg(r.review_score) AS avg_review_score,
           count(CASE WHEN r.review_score >= 4 THEN 1 END) AS positive_reviews,
           count(CASE WHEN r.review_score <= 2 THEN 1 END) AS negative_reviews,
           sum(r.review_score) AS score_sum, count(r.review_score) AS score_n
    FROM stg_reviews r JOIN stg_items i ON i.order_id = r.order_id GROUP BY i.product_id
),
dim_products AS (
    SELECT p.product_id AS product_key, p.category_english, p.category_portuguese, p.weight_grams,
           p.volume_cubic_cm, p.photos_qty, coalesce(s.total_orders, 0) AS total_orders,
           coalesce(s.total_items_sold, 0) AS total_items_sold, coalesce(s.total_revenue, 0) AS total_revenue,
           coalesce(s.avg_item_price, 0) AS avg_item_price, coalesce(s.unique_sellers, 0) AS unique_sellers,
           s.days_on_market, r.avg_review_score, coalesce(r.review_count, 0) AS review_count,
           coalesce(r.positive_reviews, 0) AS positive_reviews, coalesce(r.negative_reviews, 0) AS negative_reviews,
           CASE WHEN coalesce(s.total_revenue, 0) >= 10000 THEN 'Top Seller'
                WHEN coalesce(s.total_revenue, 0) >= 1000 THEN 'Good Seller'
                WHEN coalesce(s.total_revenue, 0) > 0 THEN 'Low Seller' ELSE 'No Sales' END AS sales_tier,
           CASE WHEN r.avg_review_score IS NULL THEN 'No Reviews' WHEN r.avg_review_score >= 4.5 THEN 'Excellent'
                WHEN r.avg_review_score >= 4.0 THEN 'Good' WHEN r.avg_review_score >= 3.0 THEN 'Average'
                ELSE 'Poor' END AS review_tier,
           p.is_missing_category, CAST(current_timestamp AS TIMESTAMP) AS created_at
    FROM stg_products p
    LEFT JOIN product_sales s ON s.product_id = p.product_id
    LEFT JOIN product_reviews r ON r.product_id = p.product_id
)""",
    "dim_sellers": """
seller_sales AS (
    SELECT seller_id, count(DISTINCT order_id) AS total_orders, count(*) AS total_items_sold,
           round(sum(total_price), 2) AS total_revenue, avg(item_price) AS avg_item_price,
           count(DISTINCT product_id) AS unique_products, avg(delivery_delay_days) AS avg_delivery_delay_days,
           count(CASE WHEN is_late_delivery THEN 1 END) AS late_deliveries,
           count(CASE WHEN NOT is_late_delivery THEN 1 END) AS on_time_deliveries,
           datediff('day', CAST(min(purchased_at) AS DATE), CAST(max(purchased_at) AS DATE)) AS days_active
    FROM delivered_items GROUP BY seller_id
),
seller_reviews AS (
    SELECT i.seller_id, count(*) AS review_count, avg(r.review_score) AS avg_review_score,
           count(CASE WHEN r.review_score >= 4 THEN 1 END) AS positive_reviews,
           count(CASE WHEN r.review_score <= 2 THEN 1 END) AS negative_reviews
    FROM stg_reviews r JOIN stg_items i ON i.order_id = r.order_id GROUP BY i.seller_id
),
dim_sellers AS (
    SELECT s.seller_id AS seller_key, s.city, s.state, coalesce(x.total_orders, 0) AS total_orders,
           coalesce(x.total_items_sold, 0) AS total_items_sold, coalesce(x.total_revenue, 0) AS total_revenue,
           coalesce(x.avg_item_price, 0) AS avg_item_price, coalesce(x.unique_products, 0) AS unique_products,
           x.days_active, x.avg_delivery_delay_days, coalesce(x.late_deliveries, 0) AS late_deliveries,
           coalesce(x.on_time_deliveries, 0) AS on_time_deliveries,
           CASE WHEN x.on_time_deliveries + x.late_deliveries > 0 THEN
               ((20000 * x.on_time_deliveries + (x.on_time_deliveries + x.late_deliveries))
                // (2 * (x.on_time_deliveries + x.late_deliveries))) / 100.0 END AS on_time_delivery_pct,
           r.avg_review_score, coalesce(r.review_count, 0) AS review_count,
           coalesce(r.positive_reviews, 0) AS positive_reviews, coalesce(r.negative_reviews, 0) AS negative_reviews,
           CASE WHEN coalesce(x.total_revenue, 0) >= 50000 THEN 'Top Seller'
                WHEN coalesce(x.total_revenue, 0) >= 10000 THEN 'High Performer'
                WHEN coalesce(x.total_revenue, 0) >= 1000 THEN 'Medium Performer'
                WHEN coalesce(x.total_revenue, 0) > 0 THEN 'Low Performer' ELSE 'No Sales' END AS performance_tier,
           CASE WHEN r.avg_review_score IS NULL THEN 'No Reviews' WHEN r.avg_review_score >= 4.5 THEN 'Excellent'
                WHEN r.avg_review_score >= 4.0 THEN 'Good' WHEN r.avg_review_score >= 3.0 THEN 'Average'
                ELSE 'Poor' END AS review_tier,
           CAST(current_timestamp AS TIMESTAMP) AS created_at
    FROM stg_sellers s
    LEFT JOIN seller_sales x ON x.seller_id = s.seller_id
    LEFT JOIN seller_reviews r ON r.seller_id = s.seller_id
)""",
}

_FCT_ORDERS = ("stg_orders", "stg_customers", "stg_items", "stg_payments", "stg_reviews", "item_totals",
               "pay_totals", "latest_review", "fct_orders")
_FCT_ITEMS = ("stg_orders", "stg_customers", "stg_items", "fct_order_items")
_DIM_CUSTOMERS = ("stg_orders", "stg_customers", "stg_items", "stg_reviews", "item_totals", "measures", "rfm",
                  "dim_customers")
_DIM_PRODUCTS = ("stg_orders", "stg_items", "stg_reviews", "stg_products", "delivered_items", "dim_products")
_DIM_SELLERS = ("stg_orders", "stg_items", "stg_reviews", "stg_sellers", "delivered_items", "dim_sellers")


def _with(names, body: str, as_of: str = "2018-08-31") -> str:
    seen, parts = set(), []
    for n in names:
        if n not in seen:
            seen.add(n)
            parts.append(_CTE[n].strip().replace("{as_of}", as_of))
    return "WITH " + ",\n".join(parts) + "\n" + body.strip() + "\n"


# --------------------------------------------------------------------------- #
# Staging and models
# --------------------------------------------------------------------------- #
STG_ORDERS = _with(("stg_orders",), "SELECT * FROM stg_orders")
STG_ORDER_REVIEWS = _with(("stg_reviews",), "SELECT * FROM stg_reviews")
STG_GEOLOCATION = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_city AS city, geolocation_state AS state,
       avg(geolocation_lat) AS latitude, avg(geolocation_lng) AS longitude, count(*) AS coordinate_count
FROM geolocation_dataset GROUP BY 1, 2, 3
"""
FCT_ORDERS = _with(_FCT_ORDERS, "SELECT * FROM fct_orders")
FCT_ORDER_ITEMS = _with(_FCT_ITEMS, "SELECT * FROM fct_order_items")
CUSTOMER_ORDER_MEASURES = _with(
    ("stg_orders", "stg_customers", "stg_items", "stg_reviews", "item_totals", "measures"), "SELECT * FROM measures")
RFM_SCORES = _with(("stg_orders", "stg_customers", "stg_items", "stg_reviews", "item_totals", "measures", "rfm"),
                   "SELECT * FROM rfm")
DIM_CUSTOMERS = _with(_DIM_CUSTOMERS, "SELECT * FROM dim_customers")
DIM_PRODUCTS = _with(_DIM_PRODUCTS, "SELECT * FROM dim_products")
DIM_SELLERS = _with(_DIM_SELLERS, "SELECT * FROM dim_sellers")

# --------------------------------------------------------------------------- #
# Dashboard and business reports
# --------------------------------------------------------------------------- #
CATEGORY_LIST = _with(("stg_products",), """
SELECT DISTINCT category_english FROM stg_products WHERE category_english IS NOT NULL ORDER BY 1
""")
ORDERS_IN_CATEGORIES = _with(_FCT_ORDERS + _FCT_ITEMS + ("stg_products",), """
SELECT order_key, customer_key, order_status, purchased_at, order_value FROM fct_orders f
WHERE EXISTS (SELECT 1 FROM fct_order_items i JOIN stg_products p ON p.product_id = i.product_key
              WHERE i.order_key = f.order_key AND p.category_english IN ('bed_and_bath', 'Unknown'))
""")
KPI_OVERVIEW = _with(_FCT_ORDERS, """
SELECT count(DISTINCT order_key) AS total_orders, count(DISTINCT customer_key) AS total_customers,
       round(sum(order_value), 2) AS total_revenue, avg(order_value) AS avg_order_value
FROM fct_orders WHERE order_status = 'delivered'
""")
MONTHLY_ORDERS = _with(_FCT_ORDERS, """
SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, count(DISTINCT order_key) AS order_count,
       round(sum(order_value), 2) AS revenue
FROM fct_orders WHERE order_status = 'delivered' GROUP BY 1 ORDER BY 1
""")
CATEGORY_KPIS = _with(_FCT_ORDERS + _FCT_ITEMS + ("stg_products",), """
SELECT p.category_english, count(DISTINCT f.order_key) AS total_orders,
       count(DISTINCT f.customer_key) AS total_customers, round(sum(f.order_value), 2) AS total_revenue,
       avg(f.order_value) AS avg_order_value
FROM fct_orders f
JOIN (SELECT DISTINCT i.order_key, p.category_english FROM fct_order_items i
      JOIN stg_products p ON p.product_id = i.product_key) p ON p.order_key = f.order_key
WHERE f.order_status = 'delivered' GROUP BY 1
""")
SEGMENT_COUNTS = _with(_DIM_CUSTOMERS, """
SELECT customer_segment, count(*) AS customer_count FROM dim_customers GROUP BY 1
ORDER BY customer_count DESC, customer_segment ASC NULLS LAST
""")
SEGMENT_HEADLINES = _with(_DIM_CUSTOMERS, """
SELECT count(CASE WHEN customer_segment = 'Champions' THEN 1 END) AS champions,
       count(CASE WHEN customer_segment = 'Loyal Customers' THEN 1 END) AS loyal,
       count(CASE WHEN customer_segment = 'At Risk' THEN 1 END) AS at_risk
FROM dim_customers
""")
SEGMENT_REVENUE = _with(_DIM_CUSTOMERS, """
SELECT customer_segment, count(*) AS customer_count, round(sum(total_revenue), 2) AS segment_revenue
FROM dim_customers GROUP BY 1 ORDER BY segment_revenue DESC NULLS LAST, customer_segment ASC NULLS LAST
""")
TOP_CATEGORIES = _with(_FCT_ITEMS + ("stg_products",), """
SELECT p.category_english, count(DISTINCT i.order_key) AS order_count, round(sum(i.total_price), 2) AS revenue
FROM fct_order_items i JOIN stg_products p ON p.product_id = i.product_key
GROUP BY 1 ORDER BY revenue DESC, category_english ASC LIMIT 10
""")
TOP_CUSTOMERS = _with(_DIM_CUSTOMERS, """
SELECT customer_key, customer_segment, total_revenue, avg_order_value, total_orders FROM dim_customers
ORDER BY total_revenue DESC NULLS LAST, customer_key ASC LIMIT 10
""")
TOP_PRODUCTS = _with(_DIM_PRODUCTS, """
SELECT product_key, category_english, total_revenue, total_items_sold, avg_review_score FROM dim_products
ORDER BY total_revenue DESC, product_key ASC LIMIT 10
""")
TOP_SELLERS = _with(_DIM_SELLERS, """
SELECT seller_key, state, total_revenue, total_orders, on_time_delivery_pct, avg_review_score, performance_tier
FROM dim_sellers ORDER BY total_revenue DESC, seller_key ASC LIMIT 10
""")
TOP_STATES = _with(_DIM_CUSTOMERS, """
SELECT state, count(*) AS customer_count FROM dim_customers GROUP BY 1
ORDER BY customer_count DESC, state ASC NULLS LAST LIMIT 10
""")
MONTHLY_TREND = _with(_FCT_ORDERS, """
SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, count(*) AS orders,
       round(sum(order_value), 2) AS revenue, avg(order_value) AS avg_order_value
FROM fct_orders WHERE order_status = 'delivered' GROUP BY 1 ORDER BY 1
""")
CUMULATIVE_REVENUE = _with(_FCT_ORDERS, """
SELECT month, revenue, round(sum(revenue) OVER (ORDER BY month), 2) AS cumulative_revenue,
       100.0 * (revenue - lag(revenue) OVER (ORDER BY month)) / lag(revenue) OVER (ORDER BY month) AS growth_pct
FROM (SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, round(sum(order_value), 2) AS revenue
      FROM fct_orders WHERE order_status = 'delivered' GROUP BY 1) ORDER BY month
""")
STATUS_VALUE = _with(_FCT_ORDERS, """
SELECT order_status, count(*) AS order_count,
       ((2 * CAST(round(sum(order_value) * 100) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS avg_value,
       round(sum(order_value), 2) AS total_value
FROM fct_orders GROUP BY 1 ORDER BY order_count DESC, order_status ASC NULLS LAST
""")
DAILY_SALES = _with(_FCT_ORDERS, """
SELECT order_date_key AS order_date, count(*) AS orders, sum(items_count) AS items,
       round(sum(order_value), 2) AS revenue, count(DISTINCT customer_key) AS customers
FROM fct_orders WHERE order_status = 'delivered' GROUP BY 1
""")
STATE_MONTHLY_SALES = _with(_FCT_ORDERS, """
SELECT customer_state, CAST(date_trunc('month', purchased_at) AS DATE) AS month, count(*) AS orders,
       round(sum(order_value), 2) AS revenue, avg(order_value) AS avg_order_value
FROM fct_orders WHERE order_status = 'delivered' GROUP BY 1, 2
""")
MONTHLY_CATEGORY_REVENUE = _with(_FCT_ITEMS + ("stg_products",), """
SELECT CAST(date_trunc('month', i.purchased_at) AS DATE) AS month, p.category_english, count(*) AS items,
       count(DISTINCT i.order_key) AS orders, round(sum(i.total_price), 2) AS revenue
FROM fct_order_items i JOIN stg_products p ON p.product_id = i.product_key
WHERE i.is_delivered GROUP BY 1, 2
""")
SELLER_MONTHLY_TOP5 = _with(_FCT_ITEMS, """
SELECT month, seller_key, revenue, rank FROM (
    SELECT month, seller_key, revenue, rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS rank
    FROM (SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, seller_key,
                 round(sum(total_price), 2) AS revenue
          FROM fct_order_items WHERE is_delivered GROUP BY 1, 2)) WHERE rank <= 5
""")
DELIVERY_PERFORMANCE_BY_STATE = _with(_FCT_ORDERS, """
SELECT customer_state, count(*) AS delivered_orders, count(CASE WHEN is_late_delivery THEN 1 END) AS late_orders,
       ((20000 * (count(*) - count(CASE WHEN is_late_delivery THEN 1 END)) + count(*)) // (2 * count(*))) / 100.0
           AS on_time_pct,
       avg(delivery_delay_days) AS avg_delay_days, avg(days_to_customer) AS avg_days_to_customer
FROM fct_orders WHERE order_status = 'delivered' AND customer_delivered_at IS NOT NULL GROUP BY 1
""")
DELIVERY_REVIEW_IMPACT = _with(_FCT_ORDERS, """
SELECT CASE WHEN is_late_delivery THEN 'late' WHEN customer_delivered_at IS NOT NULL THEN 'on_time'
            ELSE 'not_delivered' END AS outcome,
       count(*) AS orders, avg(review_score) AS avg_review_score,
       count(CASE WHEN review_score <= 2 THEN 1 END) / count(*) AS negative_share,
       count(CASE WHEN review_score >= 4 THEN 1 END) / count(*) AS positive_share
FROM fct_orders WHERE review_score IS NOT NULL GROUP BY 1
""")
PAYMENT_MISMATCH = _with(_FCT_ORDERS, """
SELECT order_key, order_status, order_value, total_paid, round(total_paid - order_value, 2) AS difference
FROM fct_orders WHERE round(total_paid * 100) <> round(order_value * 100)
""")
REVIEW_ANSWER_LAG = _with(("stg_reviews",), """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS reviews, count(answered_at) AS answered,
       avg(epoch_us(answered_at) - epoch_us(created_at)) / 3.6e9 AS avg_answer_hours,
       max(epoch_us(answered_at) - epoch_us(created_at)) / 3.6e9 AS max_answer_hours
FROM stg_reviews GROUP BY 1
""")
SELLER_STATE_FLOWS = _with(_FCT_ITEMS, """
SELECT s.seller_state, i.customer_state, count(*) AS items, count(DISTINCT i.order_key) AS orders,
       round(sum(i.freight_price), 2) AS freight, avg(i.freight_price) AS avg_freight
FROM fct_order_items i JOIN sellers_dataset s ON s.seller_id = i.seller_key
WHERE i.is_delivered GROUP BY 1, 2
""")
CATEGORY_SCORECARD = _with(_DIM_PRODUCTS, """
SELECT d.category_english, count(*) AS products, count(CASE WHEN d.total_items_sold > 0 THEN 1 END) AS sold_products,
       round(sum(d.total_revenue), 2) AS total_revenue, sum(d.total_items_sold) AS total_items_sold,
       sum(d.review_count) AS review_count, sum(r.score_sum) / sum(r.score_n) AS avg_review_score
FROM dim_products d LEFT JOIN product_reviews r ON r.product_id = d.product_key GROUP BY 1
""")
COHORT_RETENTION = _with(_FCT_ORDERS, """
SELECT c.cohort_month, datediff('month', c.cohort_month, a.active_month) AS months_since,
       count(*) AS active_customers, s.cohort_size, count(*) / s.cohort_size AS retention
FROM (SELECT DISTINCT customer_key, CAST(date_trunc('month', purchased_at) AS DATE) AS active_month
      FROM fct_orders WHERE order_status = 'delivered' AND customer_key IS NOT NULL) a
JOIN (SELECT customer_key, min(CAST(date_trunc('month', purchased_at) AS DATE)) AS cohort_month
      FROM fct_orders WHERE order_status = 'delivered' AND customer_key IS NOT NULL GROUP BY 1) c
  ON c.customer_key = a.customer_key
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (
        SELECT customer_key, min(CAST(date_trunc('month', purchased_at) AS DATE)) AS cohort_month
        FROM fct_orders WHERE order_status = 'delivered' AND customer_key IS NOT NULL GROUP BY 1) GROUP BY 1) s
  ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since, s.cohort_size
""")
DUPLICATE_REVIEW_TEXTS = r"""
SELECT message_text, count(DISTINCT review_id) AS review_count, count(DISTINCT order_id) AS order_count,
       min(review_creation_date) AS first_created
FROM (SELECT trim(regexp_replace(lower(review_comment_message), '[\s\p{Z}\x{85}]+', ' ', 'g')) AS message_text,
             review_id, order_id, review_creation_date FROM order_reviews_dataset)
WHERE length(message_text) >= 10 GROUP BY 1 HAVING count(DISTINCT review_id) >= 2
"""
SELLER_CUSTOMER_DISTANCE = _with(_FCT_ITEMS + ("zip_centroids",), """
SELECT p.order_key, p.seller_key, c.customer_zip_code_prefix AS customer_zip, s.seller_zip_code_prefix AS seller_zip,
       2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(sc.lat - cc.lat) / 2), 2)
           + cos(radians(cc.lat)) * cos(radians(sc.lat)) * pow(sin(radians(sc.lng - cc.lng) / 2), 2))))
           AS distance_km,
       p.freight
FROM (SELECT order_key, seller_key, round(sum(freight_price), 2) AS freight FROM fct_order_items GROUP BY 1, 2) p
JOIN stg_orders o ON o.order_id = p.order_key
JOIN customers_dataset c ON c.customer_id = o.customer_id
JOIN sellers_dataset s ON s.seller_id = p.seller_key
JOIN zip_centroids cc ON cc.zip = c.customer_zip_code_prefix
JOIN zip_centroids sc ON sc.zip = s.seller_zip_code_prefix
""")


def _snapshot_rfm(as_of: str, suffix: str) -> str:
    """RFM CTEs over only the orders purchased on or before ``as_of``, with names suffixed."""
    names = ("stg_orders", "stg_customers", "stg_items", "stg_reviews", "item_totals", "measures", "rfm")
    parts = []
    for n in names:
        text = _CTE[n].strip().replace("{as_of}", as_of)
        text = text.replace("FROM (SELECT DISTINCT * FROM orders_dataset)",
                            f"FROM (SELECT DISTINCT * FROM orders_dataset "
                            f"WHERE CAST(order_purchase_timestamp AS DATE) <= DATE '{as_of}')")
        for m in ("stg_orders", "stg_customers", "stg_items", "stg_reviews", "item_totals", "enriched",
                  "measures", "rfm_base", "rfm_tiles", "rfm"):
            text = _rename(text, m, f"{m}{suffix}")
        parts.append(text)
    return ",\n".join(parts)


def _rename(text: str, old: str, new: str) -> str:
    import re

    return re.sub(rf"\b{old}\b", new, text)


SEGMENT_TRANSITIONS = (
    "WITH " + _snapshot_rfm("2018-02-28", "_b") + ",\n" + _snapshot_rfm("2018-08-31", "_a") + """
SELECT b.customer_segment AS segment_before, a.customer_segment AS segment_after, count(*) AS customer_count
FROM (SELECT customer_unique_id FROM measures_a WHERE customer_unique_id IS NOT NULL) p
LEFT JOIN rfm_b b ON b.customer_unique_id = p.customer_unique_id
LEFT JOIN rfm_a a ON a.customer_unique_id = p.customer_unique_id
GROUP BY 1, 2
""")
REPEAT_PURCHASE_GAPS = _with(_FCT_ORDERS, """
SELECT customer_key, order_key, previous_order_key, gap_days FROM (
    SELECT customer_key, order_key,
           lag(order_key) OVER w AS previous_order_key,
           datediff('day', CAST(lag(purchased_at) OVER w AS DATE), CAST(purchased_at AS DATE)) AS gap_days
    FROM fct_orders WHERE customer_key IS NOT NULL
    WINDOW w AS (PARTITION BY customer_key ORDER BY purchased_at, order_key))
WHERE previous_order_key IS NOT NULL
""")
PURCHASE_SESSIONS = _with(_FCT_ORDERS, """
SELECT customer_key, min(purchased_at) AS session_start, max(purchased_at) AS session_end, count(*) AS order_count,
       round(sum(order_value), 2) AS revenue
FROM (SELECT *, sum(new_session) OVER (PARTITION BY customer_key ORDER BY purchased_at, order_key
                                       ROWS UNBOUNDED PRECEDING) AS session_no
      FROM (SELECT *, CASE WHEN lag(purchased_at) OVER (PARTITION BY customer_key ORDER BY purchased_at, order_key)
                                IS NULL
                            OR epoch_us(purchased_at) - epoch_us(lag(purchased_at) OVER
                                   (PARTITION BY customer_key ORDER BY purchased_at, order_key)) > 2592000000000
                           THEN 1 ELSE 0 END AS new_session
            FROM fct_orders WHERE customer_key IS NOT NULL))
GROUP BY customer_key, session_no
""")

# --------------------------------------------------------------------------- #
# Raw-export summaries and profiles
# --------------------------------------------------------------------------- #
STATUS_COUNTS = """
SELECT order_status, count(*) AS order_count FROM orders_dataset GROUP BY 1
ORDER BY order_count DESC, order_status ASC NULLS LAST
"""
MONTHLY_DELIVERED = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS order_count
FROM orders_dataset WHERE order_status = 'delivered' GROUP BY 1 ORDER BY 1
"""
MONTHLY_PAYMENTS = """
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, count(DISTINCT o.order_id) AS order_count,
       round(sum(p.payment_value), 2) AS total_revenue, avg(p.payment_value) AS avg_order_value
FROM orders_dataset o LEFT JOIN order_payments_dataset p ON p.order_id = o.order_id
WHERE o.order_status = 'delivered' GROUP BY 1 ORDER BY 1
"""
BUSINESS_SUMMARY = """
SELECT count(DISTINCT o.order_id) AS total_orders, count(DISTINCT o.customer_id) AS total_customers,
       count(DISTINCT i.product_id) AS total_products, count(DISTINCT i.seller_id) AS total_sellers,
       round(sum(p.payment_value), 2) AS total_revenue, avg(p.payment_value) AS avg_order_value,
       avg(i.price) AS avg_item_price, count(DISTINCT r.review_id) AS total_reviews,
       avg(r.review_score) AS avg_review_score
FROM orders_dataset o
LEFT JOIN order_items_dataset i ON i.order_id = o.order_id
LEFT JOIN order_payments_dataset p ON p.order_id = o.order_id
LEFT JOIN order_reviews_dataset r ON r.order_id = o.order_id
WHERE o.order_status = 'delivered'
"""
DUPLICATE_PROFILE = """
SELECT 'orders_dataset' AS table_name, count(*) AS total_rows, count(DISTINCT order_id) AS unique_keys,
       count(*) - count(DISTINCT order_id) AS duplicates FROM orders_dataset
UNION ALL
SELECT 'customers_dataset', count(*), count(DISTINCT customer_id), count(*) - count(DISTINCT customer_id)
FROM customers_dataset
UNION ALL
SELECT 'products_dataset', count(*), count(DISTINCT product_id), count(*) - count(DISTINCT product_id)
FROM products_dataset
UNION ALL
SELECT 'sellers_dataset', count(*), count(DISTINCT seller_id), count(*) - count(DISTINCT seller_id)
FROM sellers_dataset
UNION ALL
SELECT 'order_items_dataset', count(*), count(DISTINCT order_id || '-' || CAST(order_item_id AS VARCHAR)),
       count(*) - count(DISTINCT order_id || '-' || CAST(order_item_id AS VARCHAR)) FROM order_items_dataset
"""


def _null_rows(table: str, cols: tuple[str, ...]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
        f"count(*) - count({c}) AS null_count FROM {table}"
        for c in cols
    )


def _null_profile() -> str:
    from agora.plans.profiling import NULL_PROFILE_COLUMNS

    return "\nUNION ALL\n".join(_null_rows(t, cols) for t, cols in NULL_PROFILE_COLUMNS.items())


NULL_PROFILE = _null_profile()
ORPHAN_PROFILE = """
WITH links AS (
    SELECT 'order_items_dataset' AS child, 'orders_dataset' AS parent, count(*) AS orphans
    FROM order_items_dataset c WHERE NOT EXISTS (SELECT 1 FROM orders_dataset p WHERE p.order_id = c.order_id)
    UNION ALL
    SELECT 'order_payments_dataset', 'orders_dataset', count(*)
    FROM order_payments_dataset c WHERE NOT EXISTS (SELECT 1 FROM orders_dataset p WHERE p.order_id = c.order_id)
    UNION ALL
    SELECT 'order_reviews_dataset', 'orders_dataset', count(*)
    FROM order_reviews_dataset c WHERE NOT EXISTS (SELECT 1 FROM orders_dataset p WHERE p.order_id = c.order_id)
    UNION ALL
    SELECT 'orders_dataset', 'customers_dataset', count(*)
    FROM orders_dataset c WHERE NOT EXISTS (SELECT 1 FROM customers_dataset p WHERE p.customer_id = c.customer_id)
    UNION ALL
    SELECT 'order_items_dataset', 'products_dataset', count(*)
    FROM order_items_dataset c WHERE NOT EXISTS (SELECT 1 FROM products_dataset p WHERE p.product_id = c.product_id)
    UNION ALL
    SELECT 'order_items_dataset', 'sellers_dataset', count(*)
    FROM order_items_dataset c WHERE NOT EXISTS (SELECT 1 FROM sellers_dataset p WHERE p.seller_id = c.seller_id)
)
SELECT * FROM links UNION ALL SELECT 'TOTAL', 'ALL', sum(orphans) FROM links
"""
MILESTONE_GAPS = """
SELECT count(CASE WHEN order_approved_at IS NULL THEN 1 END) AS null_order_approved_at,
       count(CASE WHEN order_delivered_carrier_date IS NULL THEN 1 END) AS null_order_delivered_carrier_date
FROM orders_dataset WHERE order_delivered_customer_date IS NOT NULL
"""


def _date_floor_counts() -> str:
    from agora.plans.profiling import DATE_COLUMNS

    rows = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"count(CASE WHEN {c} < TIMESTAMP '2015-01-01 00:00:00' THEN 1 END) AS n_before FROM {t}"
        for t, cols in DATE_COLUMNS.items() for c in cols
    ]
    body = "\nUNION ALL\n".join(rows)
    return f"WITH per_col AS (\n{body}\n)\nSELECT * FROM per_col UNION ALL SELECT 'ALL', 'TOTAL', sum(n_before) FROM per_col\n"


DATE_FLOOR_COUNTS = _date_floor_counts()
DATE_FLOOR_ROWS = """
SELECT * FROM (
    SELECT 'orders_dataset' AS table_name, order_id AS row_key,
           min(least(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                     order_delivered_customer_date, order_estimated_delivery_date)) AS earliest_date
    FROM orders_dataset
    WHERE least(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                order_delivered_customer_date, order_estimated_delivery_date) < TIMESTAMP '2015-01-01'
    GROUP BY 1, 2 ORDER BY row_key LIMIT 10)
UNION ALL
SELECT * FROM (
    SELECT 'order_reviews_dataset', review_id || '|' || order_id AS row_key,
           min(least(review_creation_date, review_answer_timestamp))
    FROM order_reviews_dataset
    WHERE least(review_creation_date, review_answer_timestamp) < TIMESTAMP '2015-01-01'
    GROUP BY 1, 2 ORDER BY row_key LIMIT 10)
UNION ALL
SELECT * FROM (
    SELECT 'order_items_dataset', order_id || '-' || CAST(order_item_id AS VARCHAR) AS row_key,
           min(shipping_limit_date)
    FROM order_items_dataset WHERE shipping_limit_date < TIMESTAMP '2015-01-01'
    GROUP BY 1, 2 ORDER BY row_key LIMIT 10)
"""


def _table_census() -> str:
    from agora.sources.schemas import TABLES

    return "\nUNION ALL\n".join(
        f"SELECT 'raw' AS layer, '{t}' AS table_name, count(*) AS row_count, {len(s)} AS column_count FROM {t}"
        for t, s in TABLES.items()
    )


TABLE_CENSUS = _table_census()
TOTAL_ROWS = f"SELECT count(*) AS table_count, sum(row_count) AS total_rows FROM (\n{TABLE_CENSUS}\n)"
TABLE_PREVIEW = "SELECT * FROM orders_dataset ORDER BY order_id LIMIT 10"

# --------------------------------------------------------------------------- #
# Warehouse building blocks
# --------------------------------------------------------------------------- #
STG_CUSTOMERS = _with(("stg_customers",), "SELECT * FROM stg_customers")
STG_SELLERS = _with(("stg_sellers",), "SELECT * FROM stg_sellers")
STG_ORDER_ITEMS = _with(("stg_items",), "SELECT * FROM stg_items")
STG_ORDER_PAYMENTS = _with(("stg_payments",), "SELECT * FROM stg_payments")
STG_PRODUCTS = _with(("stg_products",), "SELECT * FROM stg_products")
ORDER_ITEM_TOTALS = _with(("stg_items", "item_totals"), "SELECT * FROM item_totals")
ORDER_PAYMENT_TOTALS = _with(("stg_payments", "pay_totals"), "SELECT * FROM pay_totals")
LATEST_REVIEW = _with(("stg_reviews", "latest_review"), "SELECT * FROM latest_review")
REPRESENTATIVE_CUSTOMER = _with(("stg_customers",), """
SELECT customer_unique_id, city, state, zip_code_prefix FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id DESC) AS rn
    FROM stg_customers WHERE customer_unique_id IS NOT NULL) WHERE rn = 1
""")

# --------------------------------------------------------------------------- #
# Reviews, addresses and cities
# --------------------------------------------------------------------------- #
FCT_REVIEWS = _with(("stg_orders", "stg_customers", "stg_reviews"), """
SELECT r.review_id, r.order_id AS order_key, c.customer_unique_id AS customer_key,
       CAST(r.created_at AS DATE) AS review_date_key, o.order_status, r.review_score, r.sentiment, r.has_comment,
       r.created_at AS reviewed_at, r.answered_at,
       datediff('day', CAST(r.created_at AS DATE), CAST(r.answered_at AS DATE)) AS days_to_answer,
       datediff('day', CAST(o.customer_delivered_at AS DATE), CAST(r.created_at AS DATE)) AS days_after_delivery,
       o.is_late_delivery,
       row_number() OVER (PARTITION BY r.order_id ORDER BY r.created_at DESC, r.review_id DESC) = 1 AS is_latest,
       now() AS created_at
FROM stg_reviews r JOIN stg_orders o USING (order_id) LEFT JOIN stg_customers c USING (customer_id)
""")
CUSTOMER_ADDRESS_HISTORY = _with(("stg_orders", "stg_customers"), """
, used AS (
    SELECT customer_unique_id AS customer_key, zip_code_prefix, state, purchased_at, order_id,
           lag((zip_code_prefix, state)) OVER person IS DISTINCT FROM (zip_code_prefix, state) AS moved
    FROM stg_orders JOIN stg_customers USING (customer_id)
    WINDOW person AS (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id)),
numbered AS (
    SELECT *, sum(CAST(moved AS INT)) OVER (PARTITION BY customer_key ORDER BY purchased_at, order_id) AS address_no
    FROM used),
periods AS (
    SELECT customer_key, address_no, zip_code_prefix, state, min(purchased_at) AS valid_from, count(*) AS order_count
    FROM numbered GROUP BY ALL)
SELECT customer_key, CAST(address_no AS BIGINT) AS address_no, zip_code_prefix, state, valid_from,
       lead(valid_from) OVER later AS valid_to, order_count, lead(valid_from) OVER later IS NULL AS is_current
FROM periods WINDOW later AS (PARTITION BY customer_key ORDER BY address_no)
""".lstrip())
_PLACE = """nullif(regexp_replace(trim(regexp_replace(strip_accents(lower({})), '\\s+', ' ', 'g')),
                                 ' / [a-z]{{2}}$', ''), '')"""
CITY_SUPPLY_DEMAND = _with(_FCT_ITEMS + ("stg_sellers",), f"""
, places AS (SELECT state, {_PLACE.format("city")} AS city FROM stg_customers
             UNION SELECT state, {_PLACE.format("city")} FROM stg_sellers),
bought AS (
    SELECT c.state, {_PLACE.format("c.city")} AS city, count(DISTINCT customer_unique_id) AS buyers,
           count(DISTINCT order_key) AS orders, round(sum(total_price), 2) AS bought_value
    FROM fct_order_items i JOIN stg_orders o ON o.order_id = i.order_key JOIN stg_customers c USING (customer_id)
    WHERE i.order_status = 'delivered' GROUP BY 1, 2),
sold AS (
    SELECT s.state, {_PLACE.format("s.city")} AS city, count(DISTINCT s.seller_id) AS sellers,
           round(sum(total_price), 2) AS sold_value
    FROM stg_sellers s LEFT JOIN fct_order_items i ON i.seller_key = s.seller_id AND i.order_status = 'delivered'
    GROUP BY 1, 2)
SELECT p.state, p.city, coalesce(buyers, 0) AS buyers, coalesce(orders, 0) AS orders,
       coalesce(bought_value, 0) AS bought_value, coalesce(sellers, 0) AS sellers, coalesce(sold_value, 0) AS sold_value
FROM places p
LEFT JOIN bought b ON b.state IS NOT DISTINCT FROM p.state AND b.city IS NOT DISTINCT FROM p.city
LEFT JOIN sold s ON s.state IS NOT DISTINCT FROM p.state AND s.city IS NOT DISTINCT FROM p.city
""".lstrip())
MONTHLY_CHURN = _with(("stg_orders", "stg_customers"), """
, bought AS (
    SELECT DISTINCT customer_unique_id AS person, CAST(purchased_at AS DATE) AS day
    FROM stg_orders JOIN stg_customers USING (customer_id)),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH))
                AS DATE) AS month FROM bought),
states AS (
    SELECT month, person, last_day(month) - max(day) <= 90 AS active, min(day) >= month AS is_new
    FROM months JOIN bought ON day <= last_day(month) GROUP BY month, person),
changes AS (SELECT *, lag(active) OVER (PARTITION BY person ORDER BY month) AS before FROM states)
SELECT month, count_if(active) AS active_customers, count_if(NOT active) AS churned_customers,
       count_if(is_new) AS new_customers, count_if(coalesce(before, false) AND NOT active) AS lost_customers,
       count_if(NOT coalesce(before, true) AND active) AS won_back_customers, count_if(NOT active) / count(*) AS churn_rate
FROM changes GROUP BY month
""".lstrip())
DATE_ORDER_TESTS = _with(("stg_orders", "stg_reviews"), """
, dated AS (
    SELECT order_id, order_status, CAST(purchased_at AS DATE) AS purchase, CAST(approved_at AS DATE) AS approval,
           CAST(carrier_delivered_at AS DATE) AS carrier, CAST(customer_delivered_at AS DATE) AS delivery,
           CAST(estimated_delivery_date AS DATE) AS estimate,
           (SELECT CAST(min(created_at) AS DATE) FROM stg_reviews r WHERE r.order_id = o.order_id) AS review
    FROM stg_orders o),
pairs AS (
    SELECT order_id, 'approval_before_purchase' AS rule, order_status, purchase AS first_date, approval AS second_date
    FROM dated
    UNION ALL SELECT order_id, 'carrier_before_approval', order_status, approval, carrier FROM dated
    UNION ALL SELECT order_id, 'delivery_before_carrier', order_status, carrier, delivery FROM dated
    UNION ALL SELECT order_id, 'delivery_before_purchase', order_status, purchase, delivery FROM dated
    UNION ALL SELECT order_id, 'estimate_before_purchase', order_status, purchase, estimate FROM dated
    UNION ALL SELECT order_id, 'review_before_purchase', order_status, purchase, review FROM dated)
SELECT order_id AS order_key, rule, order_status, first_date, second_date, first_date - second_date AS days_early
FROM pairs WHERE second_date < first_date
""".lstrip())
COMPLAINT_PHRASES = _with(("stg_reviews", "stg_items", "stg_products"), r"""
, reviews AS (
    SELECT row_number() OVER () AS review, order_id, sentiment = 'Negative' AS negative,
           regexp_extract_all(lower(review_comment_message), '[\p{L}\p{M}\p{Nd}]+') AS words
    FROM stg_reviews WHERE review_comment_message IS NOT NULL),
placed AS (
    SELECT DISTINCT review, negative, category_english
    FROM reviews JOIN stg_items USING (order_id) JOIN stg_products USING (product_id)),
totals AS (
    SELECT category_english, count(*) AS n, count_if(negative) AS bad FROM placed GROUP BY category_english),
phrases AS (
    SELECT DISTINCT review, words[i] || ' ' || words[i + 1] AS phrase
    FROM (SELECT review, words, unnest(range(1, len(words))) AS i FROM reviews)),
found AS (
    SELECT category_english, phrase, count(*) AS reviews, count_if(negative) AS negative_reviews
    FROM placed JOIN phrases USING (review) GROUP BY category_english, phrase),
ranked AS (
    SELECT *, negative_reviews * n - reviews * bad AS scaled,
           row_number() OVER (PARTITION BY category_english
                              ORDER BY negative_reviews * n - reviews * bad DESC, phrase) AS rank
    FROM found JOIN totals USING (category_english))
SELECT category_english, rank, phrase, reviews, negative_reviews, scaled / n AS excess
FROM ranked WHERE scaled > 0 AND rank <= 10
""".lstrip())
