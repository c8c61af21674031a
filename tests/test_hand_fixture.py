"""The warehouse on a small marketplace whose expected figures were computed by hand."""

from __future__ import annotations

import pytest

from agora.plans import profiling as P
from agora.plans import reports as R
from agora.plans.warehouse import Warehouse
from tests.fixtures import raw_of


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(raw_of(spark))


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_stg_orders_delay_in_calendar_days(wh):
    o = by_key(wh.stg_orders, "order_id")
    assert [o[k]["delivery_delay_days"] for k in ("o1", "o2", "o3", "o4")] == [0, 3, None, None]
    assert [o[k]["is_late_delivery"] for k in ("o1", "o2", "o3", "o4")] == [False, True, False, False]


def test_stg_reviews_comment_and_sentiment(wh):
    r = by_key(wh.stg_order_reviews, "review_id")
    assert [r[k]["has_comment"] for k in ("r1", "r2", "r3", "r4")] == [False, True, False, False]
    assert r["r4"]["sentiment"] == "Negative" and r["r3"]["sentiment"] == "Positive"


def test_stg_products_translation(wh):
    p = by_key(wh.stg_products, "product_id")
    assert p["p2"]["category_english"] == "Unknown" and p["p3"]["category_english"] == "Unknown"
    assert [p[k]["is_missing_category"] for k in ("p1", "p2", "p3")] == [False, False, True]
    assert p["p1"]["volume_cubic_cm"] == 20 * 5 * 15


def test_fct_orders_totals_and_flags(wh):
    f = by_key(wh.fct_orders, "order_key")
    assert [f[k]["order_value"] for k in ("o1", "o2", "o3", "o4")] == [275.0, 100.0, 30.0, 0.0]
    assert f["o1"]["is_multi_seller"] and f["o1"]["primary_payment_type"] == "Voucher"
    assert f["o2"]["review_score"] == 4 and f["o2"]["days_to_carrier"] == 1
    assert f["o3"]["total_paid"] == 0.0 and f["o3"]["max_installments"] == 1
    assert f["o4"]["primary_payment_type"] == "Other"


def test_customer_measures_count_every_review(wh):
    m = by_key(wh.int_customer_orders, "customer_unique_id")
    u1 = m["u1"]
    assert (u1["total_orders"], u1["total_revenue"], u1["total_freight_paid"]) == (2, 475.0, 65.0)
    assert (u1["late_deliveries"], u1["avg_delivery_delay_days"], u1["days_since_last_order"]) == (2, 2.0, 211)
    assert u1["customer_state"] == "RJ"
    assert m["u2"]["days_since_last_order"] == -2
    assert m["u3"]["total_revenue"] == 0.0 and m["u3"]["avg_order_value"] is None


def test_rfm_scores_of_two_people(wh):
    s = by_key(wh.int_rfm_scores, "customer_unique_id")
    assert set(s) == {"u1", "u2"}
    assert (s["u1"]["rfm_string"], s["u1"]["customer_segment"], s["u1"]["customer_tier"]) == (
        "422", "Potential Loyalists", "Medium Value")
    assert (s["u2"]["rfm_string"], s["u2"]["customer_segment"], s["u2"]["customer_tier"]) == (
        "511", "Recent Customers", "Low Value")


def test_dim_customers_address_and_flags(wh):
    d = by_key(wh.dim_customers, "customer_key")
    assert d["u1"]["state"] == "RJ"
    assert d["u3"]["customer_segment"] is None and d["u3"]["has_cancellations"]
    assert not d["u2"]["has_negative_reviews"] and d["u1"]["has_negative_reviews"]


def test_product_scorecard(wh):
    p = by_key(wh.dim_products, "product_key")
    p1 = p["p1"]
    assert (p1["total_orders"], p1["total_items_sold"], p1["total_revenue"], p1["days_on_market"]) == (2, 3, 320.0, 21)
    assert (p1["review_count"], p1["avg_review_score"], p1["sales_tier"], p1["review_tier"]) == (
        4, 3.75, "Low Seller", "Average")
    assert (p["p4"]["sales_tier"], p["p4"]["review_tier"], p["p4"]["days_on_market"]) == ("No Sales", "No Reviews", None)


def test_seller_scorecard(wh):
    s = by_key(wh.dim_sellers, "seller_key")
    s1 = s["s1"]
    assert (s1["total_orders"], s1["total_revenue"], s1["late_deliveries"], s1["on_time_deliveries"]) == (3, 350.0, 1, 3)
    assert (s1["on_time_delivery_pct"], s1["days_active"]) == (75.0, 235)
    assert s["s3"]["on_time_delivery_pct"] is None and s["s3"]["performance_tier"] == "No Sales"


def test_kpis_with_and_without_category_filter(wh):
    everything = R.kpi_overview(R.orders_in_categories(wh.fct_orders, wh.fct_order_items, wh.dim_products, None))
    assert tuple(everything.first()) == (3, 2, 405.0, 135.0)
    unknown = R.kpi_overview(R.orders_in_categories(wh.fct_orders, wh.fct_order_items, wh.dim_products, ["Unknown"]))
    assert tuple(unknown.first()) == (2, 2, 305.0, 152.5)
    none = R.kpi_overview(R.orders_in_categories(wh.fct_orders, wh.fct_order_items, wh.dim_products, ["nothing"]))
    assert tuple(none.first()) == (0, 0, None, None)


def test_top_categories_at_item_grain(wh):
    rows = {r["category_english"]: (r["order_count"], r["revenue"]) for r in
            R.top_categories(wh.fct_order_items, wh.dim_products).collect()}
    assert rows == {"books": (2, 320.0), "Unknown": (2, 85.0)}


def test_monthly_payments_mean_is_per_payment_row(wh):
    rows = {r["month"].month: tuple(r)[1:] for r in P.monthly_payments(wh.raw.orders, wh.raw.order_payments).collect()}
    assert rows[1] == (1, 275.0, 137.5)
    assert rows[9] == (1, None, None)


def test_business_summary_matches_the_fanned_out_join(wh):
    row = P.business_summary(wh.raw).first()
    assert (row["total_revenue"], row["avg_order_value"], row["total_customers"]) == (1025.0, 128.125, 3)
    assert (row["total_orders"], row["total_products"], row["total_sellers"], row["total_reviews"]) == (3, 3, 2, 3)


def test_milestone_gaps_and_date_floor(wh):
    assert tuple(P.milestone_gaps(wh.raw.orders).first()) == (1, 0)
    counts = {(r["table_name"], r["column_name"]): r["n_before"] for r in P.date_floor_counts(wh.raw).collect()}
    assert counts[("orders_dataset", "order_approved_at")] == 1
    assert counts[("ALL", "TOTAL")] == 1
