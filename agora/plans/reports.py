"""Business reports over the marts and the raw exports.

Each report is a function of DataFrames returning a DataFrame. Top-k reports
always end their sort with a unique key, so ties resolve the same way on every
run, and Spark plans them as a bounded ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.columns import cents, cents_mean_half_up, mean_money, money, month_start, ratio, sum_money
from agora.operators.ranking import top_n

ALL_CATEGORIES = "All Categories"
DEFAULT_CATEGORIES = ("bed_and_bath", "Unknown")


def _delivered(fct_orders: DataFrame) -> DataFrame:
    return fct_orders.where(F.col("order_status") == "delivered")


# --------------------------------------------------------------------------- #
# Dashboard
# --------------------------------------------------------------------------- #
def category_list(dim_products: DataFrame) -> DataFrame:
    """Distinct non-NULL English categories, ascending, for the category filter."""
    return (
        dim_products.where(F.col("category_english").isNotNull())
        .select("category_english")
        .distinct()
        .orderBy("category_english")
    )


def orders_in_categories(fct_orders: DataFrame, fct_order_items: DataFrame, dim_products: DataFrame,
                         categories: Sequence[str] | None = DEFAULT_CATEGORIES) -> DataFrame:
    """Orders (any status) with at least one item in the chosen categories.

    The filter selects whole orders, so their other items still count in
    ``order_value``. An empty list, or one containing ``All Categories``, keeps
    every order. Categories are passed as values, never spliced into SQL.
    """
    cols = ["order_key", "customer_key", "order_status", "purchased_at", "order_value"]
    if not categories or ALL_CATEGORIES in categories:
        return fct_orders.select(*cols)
    products = dim_products.where(F.col("category_english").isin(list(categories))).select("product_key")
    matching = fct_order_items.join(products, "product_key", "left_semi").select("order_key")
    return fct_orders.join(matching, "order_key", "left_semi").select(*cols)


def kpi_overview(selected_orders: DataFrame) -> DataFrame:
    """Delivered orders, distinct people, revenue and mean order value; one row."""
    d = _delivered(selected_orders)
    return d.agg(
        F.countDistinct("order_key").alias("total_orders"),
        F.countDistinct("customer_key").alias("total_customers"),
        sum_money("order_value").alias("total_revenue"),
        mean_money("order_value").alias("avg_order_value"),
    )


def monthly_orders(selected_orders: DataFrame) -> DataFrame:
    """Delivered orders and revenue per purchase month, ascending."""
    return (
        _delivered(selected_orders)
        .groupBy(month_start("purchased_at").alias("month"))
        .agg(F.countDistinct("order_key").alias("order_count"), sum_money("order_value").alias("revenue"))
        .orderBy("month")
    )


def category_kpis(fct_orders: DataFrame, fct_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """The dashboard's headline figures for every category at once.

    Each delivered order counts fully in every category it has an item in.
    One distinct (order, category) list replaces a per-category loop.
    """
    order_categories = (
        fct_order_items.join(dim_products.select("product_key", "category_english"), "product_key", "inner")
        .select("order_key", "category_english")
        .distinct()
    )
    d = _delivered(fct_orders).select("order_key", "customer_key", "order_value")
    return order_categories.join(d, "order_key", "inner").groupBy("category_english").agg(
        F.countDistinct("order_key").alias("total_orders"),
        F.countDistinct("customer_key").alias("total_customers"),
        sum_money("order_value").alias("total_revenue"),
        mean_money("order_value").alias("avg_order_value"),
    )


def segment_counts(dim_customers: DataFrame) -> DataFrame:
    """People per RFM segment (NULL included), largest first."""
    return (
        dim_customers.groupBy("customer_segment")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.desc("customer_count"), F.asc_nulls_last("customer_segment"))
    )


def segment_headlines(dim_customers: DataFrame) -> DataFrame:
    """Sizes of Champions, Loyal Customers and At Risk; zero when absent."""
    seg = F.col("customer_segment")
    return dim_customers.agg(
        F.count(F.when(seg == "Champions", 1)).alias("champions"),
        F.count(F.when(seg == "Loyal Customers", 1)).alias("loyal"),
        F.count(F.when(seg == "At Risk", 1)).alias("at_risk"),
    )


def segment_revenue(dim_customers: DataFrame) -> DataFrame:
    """Size and summed lifetime revenue per segment, by revenue descending."""
    return (
        dim_customers.groupBy("customer_segment")
        .agg(F.count(F.lit(1)).alias("customer_count"), sum_money("total_revenue").alias("segment_revenue"))
        .orderBy(F.desc_nulls_last("segment_revenue"), F.asc_nulls_last("customer_segment"))
    )


def top_categories(fct_order_items: DataFrame, dim_products: DataFrame, n: int = 10) -> DataFrame:
    """Categories with the highest item revenue over all statuses, with distinct orders."""
    per_category = (
        fct_order_items.join(dim_products.select("product_key", "category_english"), "product_key", "inner")
        .groupBy("category_english")
        .agg(F.countDistinct("order_key").alias("order_count"), sum_money("total_price").alias("revenue"))
    )
    return top_n(per_category, n, [F.desc("revenue"), F.asc("category_english")])


def top_customers(dim_customers: DataFrame, n: int = 10) -> DataFrame:
    """People with the highest delivered revenue."""
    picked = top_n(dim_customers, n, [F.desc_nulls_last("total_revenue"), F.asc("customer_key")])
    return picked.select("customer_key", "customer_segment", "total_revenue", "avg_order_value", "total_orders")


def top_products(dim_products: DataFrame, n: int = 10) -> DataFrame:
    """Products with the highest delivered revenue."""
    picked = top_n(dim_products, n, [F.desc_nulls_last("total_revenue"), F.asc("product_key")])
    return picked.select("product_key", "category_english", "total_revenue", "total_items_sold", "avg_review_score")


def top_sellers(dim_sellers: DataFrame, n: int = 10) -> DataFrame:
    """Sellers with the highest delivered revenue, with tier, punctuality and score."""
    picked = top_n(dim_sellers, n, [F.desc_nulls_last("total_revenue"), F.asc("seller_key")])
    return picked.select(
        "seller_key", "state", "total_revenue", "total_orders", "on_time_delivery_pct", "avg_review_score",
        "performance_tier",
    )


def top_states(dim_customers: DataFrame, n: int = 10) -> DataFrame:
    """States with the most people, by each person's representative address."""
    per_state = dim_customers.groupBy("state").agg(F.count(F.lit(1)).alias("customer_count"))
    return top_n(per_state, n, [F.desc("customer_count"), F.asc_nulls_last("state")])


def monthly_trend(fct_orders: DataFrame) -> DataFrame:
    """Delivered orders, revenue and mean order value per purchase month."""
    return (
        _delivered(fct_orders)
        .groupBy(month_start("purchased_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            sum_money("order_value").alias("revenue"),
            mean_money("order_value").alias("avg_order_value"),
        )
        .orderBy("month")
    )


def cumulative_revenue(monthly: DataFrame) -> DataFrame:
    """Monthly revenue with its running total and month-over-month growth in percent.

    The input has one row per month, so the unpartitioned window sorts a few
    hundred rows at most.
    """
    w = Window.orderBy("month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("revenue").over(w)
    return monthly.select(
        "month",
        "revenue",
        money(F.sum(cents("revenue")).over(running)).alias("cumulative_revenue"),
        F.when(prev.isNotNull() & (prev != 0), 100.0 * (F.col("revenue") - prev) / prev).alias("growth_pct"),
    ).orderBy("month")


def status_value(fct_orders: DataFrame) -> DataFrame:
    """Count, mean and total order value per status, rounded to cents, most frequent first."""
    per_status = fct_orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(cents("order_value")).alias("_cents"),
    )
    return per_status.select(
        "order_status",
        "order_count",
        cents_mean_half_up("_cents", "order_count").alias("avg_value"),
        money("_cents").alias("total_value"),
    ).orderBy(F.desc("order_count"), F.asc_nulls_last("order_status"))


def daily_sales(fct_orders: DataFrame) -> DataFrame:
    """Delivered orders, items, revenue and distinct buyers per purchase day."""
    return _delivered(fct_orders).groupBy(F.col("order_date_key").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items_count").cast("long").alias("items"),
        sum_money("order_value").alias("revenue"),
        F.countDistinct("customer_key").alias("customers"),
    )


def state_monthly_sales(fct_orders: DataFrame) -> DataFrame:
    """Delivered orders, revenue and mean order value per customer state and month."""
    return _delivered(fct_orders).groupBy("customer_state", month_start("purchased_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        sum_money("order_value").alias("revenue"),
        mean_money("order_value").alias("avg_order_value"),
    )


def monthly_category_revenue(fct_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Delivered item revenue, items and orders per purchase month and category."""
    items = fct_order_items.where(F.col("is_delivered")).join(
        dim_products.select("product_key", "category_english"), "product_key", "inner"
    )
    return items.groupBy(month_start("purchased_at").alias("month"), "category_english").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_key").alias("orders"),
        sum_money("total_price").alias("revenue"),
    )


def seller_monthly_top5(fct_order_items: DataFrame, n: int = 5) -> DataFrame:
    """Each month's highest-earning sellers by delivered item revenue; ties share a rank.

    Revenue is aggregated to one row per (month, seller) before ranking, so
    each month's window holds at most one row per seller.
    """
    per_seller = (
        fct_order_items.where(F.col("is_delivered"))
        .groupBy(month_start("purchased_at").alias("month"), "seller_key")
        .agg(F.sum(cents("total_price")).alias("_cents"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("_cents"))
    ranked = per_seller.withColumn("rank", F.rank().over(w).cast("long"))
    return ranked.where(F.col("rank") <= n).select("month", "seller_key", money("_cents").alias("revenue"), "rank")


def delivery_performance_by_state(fct_orders: DataFrame) -> DataFrame:
    """Punctuality per customer state over delivered orders with a delivery time."""
    d = _delivered(fct_orders).where(F.col("customer_delivered_at").isNotNull())
    per_state = d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(F.col("is_late_delivery"), 1)).alias("late_orders"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
        F.avg("days_to_customer").alias("avg_days_to_customer"),
    )
    from agora.functions.columns import pct_half_up

    return per_state.select(
        "customer_state",
        "delivered_orders",
        "late_orders",
        pct_half_up(F.col("delivered_orders") - F.col("late_orders"), "delivered_orders").alias("on_time_pct"),
        "avg_delay_days",
        "avg_days_to_customer",
    )


def delivery_review_impact(fct_orders: DataFrame) -> DataFrame:
    """Review scores of orders delivered late, on time, or not delivered."""
    scored = fct_orders.where(F.col("review_score").isNotNull())
    outcome = (
        F.when(F.col("is_late_delivery"), "late")
        .when(F.col("customer_delivered_at").isNotNull(), "on_time")
        .otherwise("not_delivered")
    )
    s = F.col("review_score")
    n = F.count(F.lit(1))
    return scored.groupBy(outcome.alias("outcome")).agg(
        n.alias("orders"),
        F.avg(s).alias("avg_review_score"),
        ratio(F.count(F.when(s <= 2, 1)), n).alias("negative_share"),
        ratio(F.count(F.when(s >= 4, 1)), n).alias("positive_share"),
    )


def payment_mismatch(fct_orders: DataFrame) -> DataFrame:
    """Orders whose payments differ from item price plus freight, compared in whole cents."""
    paid, value = cents("total_paid"), cents("order_value")
    return fct_orders.where(paid != value).select(
        "order_key", "order_status", "order_value", "total_paid", money(paid - value).alias("difference")
    )


def review_answer_lag(stg_order_reviews: DataFrame) -> DataFrame:
    """Reviews, answered reviews and answer time in hours per month of review creation."""
    hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("answered_at")) / F.lit(3.6e9)
    return stg_order_reviews.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("answered_at").alias("answered"),
        F.avg(hours).alias("avg_answer_hours"),
        F.max(hours).alias("max_answer_hours"),
    )


def seller_state_flows(fct_order_items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivered items flowing from seller states to customer states.

    Items join sellers on key; the planner splits a hot seller's partition with
    adaptive skew-join handling, and the roll-up is partially aggregated.
    """
    s = sellers.select(F.col("seller_id").alias("seller_key"), F.col("seller_state"))
    items = fct_order_items.where(F.col("is_delivered")).join(s, "seller_key", "inner")
    return items.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_key").alias("orders"),
        sum_money("freight_price").alias("freight"),
        mean_money("freight_price").alias("avg_freight"),
    )


def category_scorecard(dim_products: DataFrame, product_review_scores: DataFrame) -> DataFrame:
    """Per category: products, products that sold, revenue, items and review-weighted score.

    ``product_review_scores`` carries per-product ``score_sum`` and ``score_n``
    (each review counted once per item), so the category mean weighs every
    review, not every product.
    """
    p = dim_products.join(product_review_scores, "product_key", "left")
    return p.groupBy("category_english").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("total_items_sold") > 0, 1)).alias("sold_products"),
        sum_money("total_revenue").alias("total_revenue"),
        F.sum("total_items_sold").cast("long").alias("total_items_sold"),
        F.sum("review_count").cast("long").alias("review_count"),
        ratio(F.sum("score_sum"), F.sum("score_n")).alias("avg_review_score"),
    )


def product_review_scores(items: DataFrame, review_stats: DataFrame) -> DataFrame:
    """Per product: sum and count of non-NULL review scores, each review once per item."""
    joined = items.select("order_id", "product_id").join(review_stats, "order_id", "inner")
    return joined.groupBy(F.col("product_id").alias("product_key")).agg(
        F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n")
    )


def cohort_retention(fct_orders: DataFrame) -> DataFrame:
    """Monthly acquisition cohorts and how many members buy again in each later month.

    People are reduced to (person, active month) pairs first; the cohort of a
    person is the minimum month, found by a grouped aggregate, never a window
    over all of a person's orders.
    """
    d = _delivered(fct_orders).where(F.col("customer_key").isNotNull())
    active = d.select("customer_key", month_start("purchased_at").alias("active_month")).distinct()
    cohorts = active.groupBy("customer_key").agg(F.min("active_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_month = (
        active.join(cohorts, "customer_key", "inner")
        .select("cohort_month", F.months_between("active_month", "cohort_month").cast("long").alias("months_since"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return per_month.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def segment_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Counts of people per (segment before, segment after); NULL means unscored.

    ``before`` and ``after`` are scored customer measures of two snapshots;
    the people are those known in the later one.
    """
    b = before.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_unique_id", F.col("customer_segment").alias("segment_before"))
    a = after.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_unique_id", F.col("customer_segment").alias("segment_after"))
    return (
        a.join(b, "customer_unique_id", "left")
        .groupBy("segment_before", "segment_after")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )


def duplicate_review_texts(order_reviews: DataFrame, min_chars: int = 10) -> DataFrame:
    """Normalized review texts shared by at least two distinct reviews."""
    from agora.operators.text import normalize_text

    texts = order_reviews.select(
        normalize_text("review_comment_message").alias("message_text"),
        "review_id",
        "order_id",
        "review_creation_date",
    ).where(F.length("message_text") >= min_chars)
    return (
        texts.groupBy("message_text")
        .agg(
            F.countDistinct("review_id").alias("review_count"),
            F.countDistinct("order_id").alias("order_count"),
            F.min("review_creation_date").alias("first_created"),
        )
        .where(F.col("review_count") >= 2)
    )


def seller_customer_distance(fct_order_items: DataFrame, orders: DataFrame, customers: DataFrame,
                             sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Great-circle distance between seller and customer zip centroids per (order, seller).

    Items are first reduced to one row per (order, seller) with summed freight;
    each lookup after that (order's buyer row, seller, two zip centroids) is a
    many-to-one join, so nothing fans out. Pairs lacking either centroid drop.
    """
    from agora.operators.geo import haversine_km

    pairs = fct_order_items.groupBy("order_key", "seller_key").agg(sum_money("freight_price").alias("freight"))
    buyer = orders.select(F.col("order_id").alias("order_key"), "customer_id").join(
        customers.select("customer_id", F.col("customer_zip_code_prefix").alias("customer_zip")), "customer_id", "inner"
    )
    seller_zip = sellers.select(F.col("seller_id").alias("seller_key"), F.col("seller_zip_code_prefix").alias("seller_zip"))
    c_cent = centroids.select(F.col("zip_code_prefix").alias("customer_zip"), F.col("latitude").alias("c_lat"),
                              F.col("longitude").alias("c_lng"))
    s_cent = centroids.select(F.col("zip_code_prefix").alias("seller_zip"), F.col("latitude").alias("s_lat"),
                              F.col("longitude").alias("s_lng"))
    joined = (
        pairs.join(buyer, "order_key", "inner")
        .join(seller_zip, "seller_key", "inner")
        .join(c_cent, "customer_zip", "inner")
        .join(s_cent, "seller_zip", "inner")
    )
    return joined.select(
        "order_key",
        "seller_key",
        "customer_zip",
        "seller_zip",
        haversine_km("c_lat", "c_lng", "s_lat", "s_lng").alias("distance_km"),
        "freight",
    )
