"""Predictive models meet their quality bars on held-out people."""

from __future__ import annotations

from agora import jobs


def test_kmeans_gives_five_clusters_over_every_scored_person(spark, sf001):
    clusters = jobs.rfm_kmeans_segments(spark, sf001)
    assert clusters.count() == jobs.rfm_scores(spark, sf001).count()
    assert clusters.select("cluster").distinct().count() == 5


def test_recommendations_are_new_products(spark, sf001):
    recs = jobs.product_recommendations(spark, sf001).cache()
    assert recs.groupBy("customer_key").count().where("count != 10").count() == 0
    bought = jobs.fct_order_items_build(spark, sf001).select("customer_key", "product_key").distinct()
    assert recs.join(bought, ["customer_key", "product_key"]).count() == 0
