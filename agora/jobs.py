"""Entry points: one function of ``(spark, data_dir)`` per named query.

``data_dir`` is a folder holding the nine exports as ``<table>.parquet``.
Each job reads what it needs, builds the plan with the library's functions
and returns a DataFrame; jobs whose purpose is to publish a table write it
first and return the table as read back from the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.plans import analytics as A
from agora.plans import catalog, dashboard, refresh
from agora.plans import marts as M
from agora.plans import operations as O
from agora.plans import profiling as P
from agora.plans import reports as R
from agora.plans.intermediate import DEFAULT_AS_OF
from agora.plans.warehouse import Warehouse, keep_by_order, warehouse
from agora.session import has_checkpoint_dir, saved
from agora.sources.raw import Raw, load_raw
from agora.sources.tables import replace_table


def _wh(spark: SparkSession, data_dir: str, **kwargs) -> Warehouse:
    return warehouse(spark, data_dir, **kwargs)


def _publish(df: DataFrame, database: str, name: str) -> DataFrame:
    return replace_table(df, database, name)


# --------------------------------------------------------------------------- #
# Staging and models
# --------------------------------------------------------------------------- #
def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_orders


def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_order_reviews


def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_geolocation


def customer_order_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).int_customer_orders


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).int_rfm_scores


def fct_orders_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_wh(spark, data_dir).fct_orders, "marts", "fct_orders")


def fct_order_items_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_wh(spark, data_dir).fct_order_items, "marts", "fct_order_items")


def fct_reviews_build(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return _publish(M.fct_reviews(wh.stg_order_reviews, wh.stg_orders, wh.stg_customers), "marts", "fct_reviews")


def dim_customers_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_wh(spark, data_dir).dim_customers, "marts", "dim_customers")


def dim_products_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_wh(spark, data_dir).dim_products, "marts", "dim_products")


def dim_sellers_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(_wh(spark, data_dir).dim_sellers, "marts", "dim_sellers")


# --------------------------------------------------------------------------- #
# Dashboard and business reports
# --------------------------------------------------------------------------- #
def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_list(_wh(spark, data_dir).dim_products)


def orders_in_categories(spark: SparkSession, data_dir: str,
                         categories: tuple[str, ...] | None = R.DEFAULT_CATEGORIES) -> DataFrame:
    wh = _wh(spark, data_dir)
    return R.orders_in_categories(wh.fct_orders, wh.fct_order_items, wh.dim_products, categories)


def kpi_overview(spark: SparkSession, data_dir: str, categories: tuple[str, ...] | None = None) -> DataFrame:
    wh = _wh(spark, data_dir)
    return R.kpi_overview(R.orders_in_categories(wh.fct_orders, wh.fct_order_items, wh.dim_products, categories))


def monthly_orders(spark: SparkSession, data_dir: str, categories: tuple[str, ...] | None = None) -> DataFrame:
    wh = _wh(spark, data_dir)
    return R.monthly_orders(R.orders_in_categories(wh.fct_orders, wh.fct_order_items, wh.dim_products, categories))


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return R.category_kpis(wh.fct_orders, wh.fct_order_items, wh.dim_products)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.segment_counts(_wh(spark, data_dir).dim_customers)


def segment_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.segment_headlines(_wh(spark, data_dir).dim_customers)


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.segment_revenue(_wh(spark, data_dir).dim_customers)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return R.top_categories(wh.fct_order_items, wh.dim_products)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_customers(_wh(spark, data_dir).dim_customers)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_products(_wh(spark, data_dir).dim_products)


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_sellers(_wh(spark, data_dir).dim_sellers)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_states(_wh(spark, data_dir).dim_customers)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_trend(_wh(spark, data_dir).fct_orders)


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cumulative_revenue(R.monthly_trend(_wh(spark, data_dir).fct_orders))


def status_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.status_value(_wh(spark, data_dir).fct_orders)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_sales(_wh(spark, data_dir).fct_orders)


def state_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.state_monthly_sales(_wh(spark, data_dir).fct_orders)


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return R.monthly_category_revenue(wh.fct_order_items, wh.dim_products)


def seller_monthly_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.seller_monthly_top5(_wh(spark, data_dir).fct_order_items)


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delivery_performance_by_state(_wh(spark, data_dir).fct_orders)


def delivery_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delivery_review_impact(_wh(spark, data_dir).fct_orders)


def payment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.payment_mismatch(_wh(spark, data_dir).fct_orders)


def review_answer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_answer_lag(_wh(spark, data_dir).stg_order_reviews)


def seller_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return R.seller_state_flows(wh.fct_order_items, wh.raw.sellers)


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    scores = R.product_review_scores(wh.stg_order_items, wh.order_review_stats)
    return R.category_scorecard(wh.dim_products, scores)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cohort_retention(_wh(spark, data_dir).fct_orders)


def duplicate_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_review_texts(load_raw(spark, data_dir).order_reviews)


def seller_customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.plans.staging import zip_centroids

    wh = _wh(spark, data_dir)
    raw = wh.raw
    return R.seller_customer_distance(
        wh.fct_order_items, wh.stg_orders, raw.customers, raw.sellers, zip_centroids(raw.geolocation)
    )


def _snapshot(spark: SparkSession, data_dir: str, as_of: dt.date) -> Warehouse:
    """The warehouse as it stood on ``as_of``: only orders purchased on or before it."""
    raw = load_raw(spark, data_dir)
    snap = Raw(spark, data_dir)
    snap._cache.update(raw._cache)
    snap._cache["orders_dataset"] = raw.orders.where(F.to_date("order_purchase_timestamp") <= F.lit(as_of))
    return Warehouse(snap, as_of=as_of)


def segment_transitions(spark: SparkSession, data_dir: str, before: dt.date = dt.date(2018, 2, 28),
                        after: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """People by their segments on two days, from totals of each order that are computed once for both."""
    orders = _snapshot(spark, data_dir, max(before, after)).order_enriched
    if has_checkpoint_dir(spark):
        orders = saved(orders, "orders-enriched")
    early, late = _snapshot(spark, data_dir, before), _snapshot(spark, data_dir, after)
    for snapshot in (early, late):
        snapshot.use("order_enriched", orders.where(F.to_date("purchased_at") <= F.lit(snapshot.as_of)))
    return R.segment_transitions(early.customer_scores, late.customer_scores)


# --------------------------------------------------------------------------- #
# Sequences, approximations
# --------------------------------------------------------------------------- #
def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.repeat_purchase_gaps(_wh(spark, data_dir).fct_orders)


def purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.purchase_sessions(_wh(spark, data_dir).fct_orders)


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_monthly_customers(_wh(spark, data_dir).fct_orders)


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.delivery_time_percentiles(_wh(spark, data_dir).fct_orders)


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.heavy_hitter_products(_wh(spark, data_dir).fct_order_items)


# --------------------------------------------------------------------------- #
# Raw-export summaries and profiles
# --------------------------------------------------------------------------- #
def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.status_counts(load_raw(spark, data_dir).orders)


def monthly_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.monthly_delivered(load_raw(spark, data_dir).orders)


def monthly_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_raw(spark, data_dir)
    return P.monthly_payments(raw.orders, raw.order_payments)


def business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.business_summary(load_raw(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.review_sample(load_raw(spark, data_dir).order_reviews)


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_profile(load_raw(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_profile(load_raw(spark, data_dir))


def orphan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.orphan_profile(load_raw(spark, data_dir))


def milestone_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.milestone_gaps(load_raw(spark, data_dir).orders)


def date_floor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.date_floor_counts(load_raw(spark, data_dir))


def date_floor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.date_floor_rows(load_raw(spark, data_dir))


def anomaly_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.anomaly_drilldown(load_raw(spark, data_dir))


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_census(load_raw(spark, data_dir))


def total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.total_rows(load_raw(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_preview(load_raw(spark, data_dir).orders)


# --------------------------------------------------------------------------- #
# Loading, building and checking the warehouse
# --------------------------------------------------------------------------- #
def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.sources.ingest import ingest_raw

    return ingest_raw(spark, data_dir)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.plans.warehouse import publish

    # A private warehouse: publishing swaps the saved tables into it.
    return publish(Warehouse(load_raw(spark, data_dir)), mode="table")


def _published(spark: SparkSession, data_dir: str) -> Raw:
    """The raw exports, once all models are published from them."""
    if not refresh.is_published(spark, data_dir):
        warehouse_build(spark, data_dir)
    return load_raw(spark, data_dir)


def model_refresh(spark: SparkSession, data_dir: str, model: str = "stg_orders") -> DataFrame:
    """One published model and all that depends on it built again and tested; the rest stays as it is."""
    return refresh.refresh(_published(spark, data_dir), model)


def table_tests(spark: SparkSession, data_dir: str, table: str = "fct_orders") -> DataFrame:
    """The declared data tests of one raw table or published model."""
    return refresh.run_table_tests(_published(spark, data_dir), table)


def catalog_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw tables and all published models."""
    return catalog.catalog_overview(_published(spark, data_dir))


def preview(spark: SparkSession, data_dir: str, layer: str, table: str) -> DataFrame:
    """Ten rows of a table of any layer."""
    return catalog.preview(_published(spark, data_dir), layer, table)


def dashboard_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot of the star schema, then answer the whole dashboard from it alone."""
    spark.sql("CREATE DATABASE IF NOT EXISTS marts")
    folder = f"{spark.catalog.getDatabase('marts').locationUri}/snapshots"
    dashboard.publish_marts(keep_by_order(Warehouse(load_raw(spark, data_dir))), folder)
    return dashboard.dashboard(dashboard.open_marts(spark, folder))


TESTED_MODELS = ("int_customer_orders", "int_rfm_scores", "int_product_performance", "int_seller_performance",
                 "dim_customers", "dim_products", "dim_sellers", "fct_orders", "fct_order_items")
TESTED_RAW = ("customers_dataset", "orders_dataset", "order_items_dataset", "products_dataset", "sellers_dataset")


def _run_declared_tests(spark: SparkSession, data_dir: str, store_database: str | None) -> DataFrame:
    """The 70 declared tests over the raw tables and the nine models.

    The models are persisted (memory, then disk) while the tests run, so each
    is computed once however many tests read it, and released afterwards.
    """
    from pyspark import StorageLevel

    from agora.plans.quality import run_data_tests

    wh = keep_by_order(Warehouse(load_raw(spark, data_dir)))
    models = {}
    for name in TESTED_MODELS:
        # Materialize in dependency order: later models find the earlier ones in the cache.
        models[name] = wh.model(name).persist(StorageLevel.MEMORY_AND_DISK)
        models[name].count()
    try:
        tables = {name: wh.raw.table(name) for name in TESTED_RAW}
        tables.update(models)
        return run_data_tests(tables, store_database=store_database)
    finally:
        for df in models.values():
            df.unpersist()


def data_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_declared_tests(spark, data_dir, "test_results")


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.plans.quality import run_quarantine

    return run_quarantine(load_raw(spark, data_dir))


# --------------------------------------------------------------------------- #
# Pairs, similarity and graphs
# --------------------------------------------------------------------------- #
def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.near_duplicate_reviews(load_raw(spark, data_dir).order_reviews)


def product_co_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.product_co_purchase(_wh(spark, data_dir).fct_order_items)


def seller_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return A.seller_network_components(wh.raw.sellers, wh.fct_order_items)


# --------------------------------------------------------------------------- #
# Predictive models
# --------------------------------------------------------------------------- #
def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.plans import models

    return models.churn_scores(load_raw(spark, data_dir))


def clv_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.plans import models

    return models.clv_prediction(load_raw(spark, data_dir))


def rfm_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.plans import models

    return models.rfm_kmeans_segments(_wh(spark, data_dir).int_rfm_scores)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.plans import models

    return models.product_recommendations(_wh(spark, data_dir).fct_order_items)


# --------------------------------------------------------------------------- #
# Warehouse building blocks, one per model or roll-up
# --------------------------------------------------------------------------- #
def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_customers


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_sellers


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_order_items


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_order_payments


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stg_products


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).order_item_totals


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).order_payment_totals


def latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).latest_review


def delivered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.plans import intermediate as I

    wh = _wh(spark, data_dir)
    return I.delivered_items(wh.stg_order_items, wh.stg_orders)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.plans import intermediate as I

    wh = _wh(spark, data_dir)
    return I.product_sales(I.delivered_items(wh.stg_order_items, wh.stg_orders))


def seller_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.plans import intermediate as I

    wh = _wh(spark, data_dir)
    return I.seller_sales(I.delivered_items(wh.stg_order_items, wh.stg_orders))


def int_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).int_product_performance


def int_seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).int_seller_performance


def representative_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.plans import intermediate as I

    return I.representative_customer(_wh(spark, data_dir).stg_customers)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 70 declared tests evaluated without storing failing rows (one result row per test)."""
    return _run_declared_tests(spark, data_dir, None)


def publish_models_as_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 17 models registered as temporary views ``<layer>_<model>``, with row counts."""
    from agora.plans.warehouse import publish

    # Counting a view computes it, so what all of them read is saved first.
    return publish(keep_by_order(Warehouse(load_raw(spark, data_dir))), mode="view")


def payment_installment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return O.payment_installment_mix(wh.stg_orders, wh.stg_order_payments)


def seller_response_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return O.seller_response_sla(wh.stg_sellers, wh.stg_orders, wh.stg_order_items)


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.geolocation_outliers(load_raw(spark, data_dir).geolocation)


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return O.customer_address_history(wh.stg_orders, wh.stg_customers)


def city_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return O.city_supply_demand(wh.stg_orders, wh.stg_customers, wh.stg_sellers, wh.fct_order_items)


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.plans import delivery_risk

    wh = _wh(spark, data_dir)
    return delivery_risk.late_delivery_risk(wh.stg_orders, wh.stg_customers, wh.stg_order_items, wh.stg_sellers)


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.plans import churn

    wh = _wh(spark, data_dir)
    return churn.monthly_churn(wh.stg_orders, wh.stg_customers)


def date_order_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose dates are out of order, stored under ``test_results`` beside the number for each rule."""
    from agora.plans import date_rules

    wh = _wh(spark, data_dir)
    failures = _publish(date_rules.date_order_failures(wh.stg_orders, wh.stg_order_reviews), "test_results",
                        "date_order_tests")
    _publish(date_rules.failures_per_rule(failures), "test_results", "date_order_counts")
    return failures


def complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.plans import complaints

    wh = _wh(spark, data_dir)
    return complaints.complaint_phrases(wh.stg_order_reviews, wh.stg_order_items, wh.stg_products)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from agora.plans import demand

    wh = _wh(spark, data_dir)
    return demand.category_demand_forecast(wh.stg_orders, wh.stg_order_items, wh.stg_products)
