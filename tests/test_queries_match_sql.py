"""Every query with a DuckDB statement returns the same rows as that statement on the sf0.01 sample."""

from __future__ import annotations

import os

import pytest

from agora import jobs
from agora.plans import duckdb_sql as SQL
from tests.compare import assert_same_rows
from tests.conftest import duckdb_over

CASES = {
    "stg_orders": (jobs.stg_orders, SQL.STG_ORDERS),
    "stg_order_reviews": (jobs.stg_order_reviews, SQL.STG_ORDER_REVIEWS),
    "stg_geolocation": (jobs.stg_geolocation, SQL.STG_GEOLOCATION),
    "customer_order_measures": (jobs.customer_order_measures, SQL.CUSTOMER_ORDER_MEASURES),
    "rfm_scores": (jobs.rfm_scores, SQL.RFM_SCORES),
    "fct_orders": (jobs.fct_orders_build, SQL.FCT_ORDERS),
    "fct_order_items": (jobs.fct_order_items_build, SQL.FCT_ORDER_ITEMS),
    "dim_customers": (jobs.dim_customers_build, SQL.DIM_CUSTOMERS),
    "dim_products": (jobs.dim_products_build, SQL.DIM_PRODUCTS),
    "dim_sellers": (jobs.dim_sellers_build, SQL.DIM_SELLERS),
    "category_list": (jobs.category_list, SQL.CATEGORY_LIST),
    "orders_in_categories": (jobs.orders_in_categories, SQL.ORDERS_IN_CATEGORIES),
    "kpi_overview": (jobs.kpi_overview, SQL.KPI_OVERVIEW),
    "monthly_orders": (jobs.monthly_orders, SQL.MONTHLY_ORDERS),
    "category_kpis": (jobs.category_kpis, SQL.CATEGORY_KPIS),
    "segment_counts": (jobs.segment_counts, SQL.SEGMENT_COUNTS),
    "segment_headlines": (jobs.segment_headlines, SQL.SEGMENT_HEADLINES),
    "segment_revenue": (jobs.segment_revenue, SQL.SEGMENT_REVENUE),
    "top_categories": (jobs.top_categories, SQL.TOP_CATEGORIES),
    "top_customers": (jobs.top_customers, SQL.TOP_CUSTOMERS),
    "top_products": (jobs.top_products, SQL.TOP_PRODUCTS),
    "top_sellers": (jobs.top_sellers, SQL.TOP_SELLERS),
    "top_states": (jobs.top_states, SQL.TOP_STATES),
    "monthly_trend": (jobs.monthly_trend, SQL.MONTHLY_TREND),
    "cumulative_revenue": (jobs.cumulative_revenue, SQL.CUMULATIVE_REVENUE),
    "status_value": (jobs.status_value, SQL.STATUS_VALUE),
    "daily_sales": (jobs.daily_sales, SQL.DAILY_SALES),
    "state_monthly_sales": (jobs.state_monthly_sales, SQL.STATE_MONTHLY_SALES),
    "monthly_category_revenue": (jobs.monthly_category_revenue, SQL.MONTHLY_CATEGORY_REVENUE),
    "seller_monthly_top5": (jobs.seller_monthly_top5, SQL.SELLER_MONTHLY_TOP5),
    "delivery_performance_by_state": (jobs.delivery_performance_by_state, SQL.DELIVERY_PERFORMANCE_BY_STATE),
    "delivery_review_impact": (jobs.delivery_review_impact, SQL.DELIVERY_REVIEW_IMPACT),
    "payment_mismatch": (jobs.payment_mismatch, SQL.PAYMENT_MISMATCH),
    "review_answer_lag": (jobs.review_answer_lag, SQL.REVIEW_ANSWER_LAG),
    "seller_state_flows": (jobs.seller_state_flows, SQL.SELLER_STATE_FLOWS),
    "category_scorecard": (jobs.category_scorecard, SQL.CATEGORY_SCORECARD),
    "cohort_retention": (jobs.cohort_retention, SQL.COHORT_RETENTION),
    "duplicate_review_texts": (jobs.duplicate_review_texts, SQL.DUPLICATE_REVIEW_TEXTS),
    "seller_customer_distance": (jobs.seller_customer_distance, SQL.SELLER_CUSTOMER_DISTANCE),
    "segment_transitions": (jobs.segment_transitions, SQL.SEGMENT_TRANSITIONS),
    "repeat_purchase_gaps": (jobs.repeat_purchase_gaps, SQL.REPEAT_PURCHASE_GAPS),
    "purchase_sessions": (jobs.purchase_sessions, SQL.PURCHASE_SESSIONS),
    "status_counts": (jobs.status_counts, SQL.STATUS_COUNTS),
    "monthly_delivered": (jobs.monthly_delivered, SQL.MONTHLY_DELIVERED),
    "monthly_payments": (jobs.monthly_payments, SQL.MONTHLY_PAYMENTS),
    "business_summary": (jobs.business_summary, SQL.BUSINESS_SUMMARY),
    "duplicate_profile": (jobs.duplicate_profile, SQL.DUPLICATE_PROFILE),
    "null_profile": (jobs.null_profile, SQL.NULL_PROFILE),
    "orphan_profile": (jobs.orphan_profile, SQL.ORPHAN_PROFILE),
    "milestone_gaps": (jobs.milestone_gaps, SQL.MILESTONE_GAPS),
    "date_floor_counts": (jobs.date_floor_counts, SQL.DATE_FLOOR_COUNTS),
    "date_floor_rows": (jobs.date_floor_rows, SQL.DATE_FLOOR_ROWS),
    "table_census": (jobs.table_census, SQL.TABLE_CENSUS),
    "total_rows": (jobs.total_rows, SQL.TOTAL_ROWS),
    "table_preview": (jobs.table_preview, SQL.TABLE_PREVIEW),
    "stg_customers": (jobs.stg_customers, SQL.STG_CUSTOMERS),
    "stg_sellers": (jobs.stg_sellers, SQL.STG_SELLERS),
    "stg_order_items": (jobs.stg_order_items, SQL.STG_ORDER_ITEMS),
    "stg_order_payments": (jobs.stg_order_payments, SQL.STG_ORDER_PAYMENTS),
    "stg_products": (jobs.stg_products, SQL.STG_PRODUCTS),
    "order_item_totals": (jobs.order_item_totals, SQL.ORDER_ITEM_TOTALS),
    "order_payment_totals": (jobs.order_payment_totals, SQL.ORDER_PAYMENT_TOTALS),
    "latest_review": (jobs.latest_review, SQL.LATEST_REVIEW),
    "representative_customer": (jobs.representative_customer, SQL.REPRESENTATIVE_CUSTOMER),
    "fct_reviews_build": (jobs.fct_reviews_build, SQL.FCT_REVIEWS),
    "customer_address_history": (jobs.customer_address_history, SQL.CUSTOMER_ADDRESS_HISTORY),
    "city_supply_demand": (jobs.city_supply_demand, SQL.CITY_SUPPLY_DEMAND),
    "monthly_churn": (jobs.monthly_churn, SQL.MONTHLY_CHURN),
    "date_order_tests": (jobs.date_order_tests, SQL.DATE_ORDER_TESTS),
    "complaint_phrases": (jobs.complaint_phrases, SQL.COMPLAINT_PHRASES),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(name, spark, sf001, duck001):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duck001, sql)


@pytest.fixture(scope="module")
def odd_dir(sf001):
    return os.path.join(os.path.dirname(sf001), "odd")


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    con = duckdb_over(odd_dir)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(name, spark, odd_dir, duck_odd):
    """The same comparison on the copy with NULLs, repeated rows and repeated keys."""
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_anomalous_orders_come_with_all_their_detail(spark, sf001, duck001):
    found = jobs.anomaly_drilldown(spark, sf001)
    sql = f"""SELECT {", ".join(found.columns)} FROM orders_dataset LEFT JOIN customers_dataset USING (customer_id)
        LEFT JOIN order_reviews_dataset USING (order_id) LEFT JOIN order_payments_dataset USING (order_id)
        LEFT JOIN order_items_dataset USING (order_id) LEFT JOIN products_dataset USING (product_id)
        LEFT JOIN sellers_dataset USING (seller_id) WHERE order_delivered_customer_date IS NOT NULL
        AND (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL)"""
    assert {"customer_zip_code_prefix", "review_comment_title", "review_comment_message", "review_answer_timestamp",
            "payment_installments", "shipping_limit_date", "product_name_lenght", "product_description_lenght",
            "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
            "seller_zip_code_prefix"} <= set(found.columns)
    assert_same_rows(found, duck001, sql)
