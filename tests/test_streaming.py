"""Streaming jobs over files arriving in two deliveries equal the batch results, including after a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from agora.functions.rules import sentiment
from agora.operators.ranking import exact_ntiles
from agora.plans.staging import stg_orders
from agora.sources.raw import read_table
from agora.streaming import jobs as S


def land(spark, data_dir, table, landing, first, last, n=6):
    df = read_table(spark, data_dir, table).withColumn("_pos", F.monotonically_increasing_id())
    sliced = exact_ntiles(df, [("_slice", ["_pos"])], n)
    for k in range(first, last + 1):
        sliced.where(F.col("_slice") == k + 1).drop("_pos", "_slice").coalesce(1).write.parquet(
            os.path.join(landing, f"{k:03d}"))


def twice(spark, data_dir, table, run):
    base = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(base, "landing")
    land(spark, data_dir, table, landing, 0, 2)
    run(os.path.join(landing, "*"), base)
    land(spark, data_dir, table, landing, 3, 5)
    return run(os.path.join(landing, "*"), base)


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_order_dedup_stream(spark, sf001, folder):
    data_dir = sf001 if folder == "sf001" else os.path.join(os.path.dirname(sf001), "odd")
    out = twice(spark, data_dir, "orders_dataset", lambda src, base: S.dedup_order_stream(
        spark, src, os.path.join(base, "out"), os.path.join(base, "ck")))
    expected = read_table(spark, data_dir, "orders_dataset").distinct()
    assert out.count() == expected.count() == expected.select("order_id").distinct().count()
    assert out.exceptAll(expected).count() == 0


def test_review_sentiment_stream(spark, sf001):
    out = twice(spark, sf001, "order_reviews_dataset", lambda src, base: S.review_sentiment_stream(
        spark, src, os.path.join(base, "out"), os.path.join(base, "ck")))
    batch = read_table(spark, sf001, "order_reviews_dataset").distinct().groupBy(
        F.to_date("review_creation_date").alias("day"), sentiment("review_score").alias("sentiment")).count()
    assert rows(out, ["day", "sentiment", "reviews"]) == rows(batch, ["day", "sentiment", "count"])


def test_seller_daily_stream(spark, sf001):
    orders = read_table(spark, sf001, "orders_dataset")
    out = twice(spark, sf001, "order_items_dataset", lambda src, base: S.seller_daily_stream(
        spark, src, orders, os.path.join(base, "out"), os.path.join(base, "ck")))
    delivered = stg_orders(orders).where(F.col("order_status") == "delivered").select(
        "order_id", F.to_date("purchased_at").alias("day"))
    items = read_table(spark, sf001, "order_items_dataset").distinct().join(delivered, "order_id")
    batch = items.groupBy("seller_id", "day").agg(
        F.count(F.lit(1)).alias("items"), F.round(F.sum(F.col("price") + F.col("freight_value")), 2).alias("revenue"))
    assert rows(out, ["seller_id", "day", "items", "revenue"]) == rows(batch, ["seller_id", "day", "items", "revenue"])


def test_late_rows_follow_the_watermark_rule(spark, sf001):
    out = twice(spark, sf001, "orders_dataset", lambda src, base: S.late_order_stream(
        spark, src, os.path.join(base, "out"), os.path.join(base, "ck")))
    assert out.where(F.col("order_purchase_timestamp") >= F.col("watermark")).count() == 0
    assert out.where(F.col("batch_id") == 0).count() == 0
