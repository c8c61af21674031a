"""Business rules: segments, tiers, labels and text checks."""

from __future__ import annotations

import itertools
from collections import Counter

from agora.functions.columns import cents_mean_half_up, pct_half_up
from agora.functions.rules import (
    customer_tier,
    has_text,
    payment_label,
    performance_tier,
    review_tier,
    rfm_segment,
    sales_tier,
    sentiment,
)


def test_segment_rule_reaches_the_expected_number_of_triples(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    got = Counter(r[0] for r in df.select(rfm_segment("r", "f", "m")).collect())
    assert got == Counter({
        "Champions": 8, "Loyal Customers": 12, "Potential Loyalists": 24, "Recent Customers": 18, "Promising": 11,
        "Need Attention": 16, "At Risk": 5, "Hibernating": 15, "Lost": 16,
    })
    assert "Cannot Lose Them" not in got


def test_tier_boundaries(spark):
    values = [0.0, 0.01, 999.99, 1000.0, 9999.99, 10000.0, 49999.99, 50000.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select(sales_tier("v"), performance_tier("v")).collect()
    assert [r[0] for r in rows] == ["No Sales", "Low Seller", "Low Seller", "Good Seller", "Good Seller",
                                    "Top Seller", "Top Seller", "Top Seller"]
    assert [r[1] for r in rows] == ["No Sales", "Low Performer", "Low Performer", "Medium Performer",
                                    "Medium Performer", "High Performer", "High Performer", "Top Seller"]
    scores = spark.createDataFrame([(2.5,), (3.0,), (4.0,), (4.5,), (None,)], "s double")
    assert [r[0] for r in scores.select(review_tier("s")).collect()] == ["Poor", "Average", "Good", "Excellent",
                                                                          "No Reviews"]
    tiers = spark.createDataFrame([(7,), (8,), (11,), (12,), (15,)], "s int")
    assert [r[0] for r in tiers.select(customer_tier("s")).collect()] == [
        "Low Value", "Medium Value", "Medium Value", "High Value", "High Value"]


def test_labels(spark):
    df = spark.createDataFrame([("credit_card", 5), ("boleto", 3), ("voucher", 1), ("debit_card", None),
                                ("not_defined", 4), (None, 2)], "t string, s int")
    rows = df.select(payment_label("t"), sentiment("s")).collect()
    assert [r[0] for r in rows] == ["Credit Card", "Boleto", "Voucher", "Debit Card", "Other", "Other"]
    assert [r[1] for r in rows] == ["Positive", "Neutral", "Negative", "Negative", "Positive", "Negative"]


def test_has_text_ignores_only_space_separators(spark):
    texts = [None, "", "   ", "  ", "\t", "\r\n", "ok", " a "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(has_text("t")).collect()] == [False, False, False, False, True, True, True, True]


def test_half_up_rounding_in_integers(spark):
    df = spark.createDataFrame([(23, 4000), (1, 3), (2, 3), (0, 0), (5, 5)], "a long, b long")
    assert [r[0] for r in df.select(pct_half_up("a", "b")).collect()] == [0.58, 33.33, 66.67, None, 100.0]
    means = spark.createDataFrame([(5, 2), (1, 2), (0, 0), (10001, 2)], "s long, n long")
    assert [r[0] for r in means.select(cents_mean_half_up("s", "n")).collect()] == [0.03, 0.01, None, 50.01]


def test_rounding_is_exact_for_doubles(spark):
    from agora.functions.columns import sum_money

    df = spark.createDataFrame([(0.1,)] * 10 + [(0.2,), (0.7,)], "x double").repartition(3)
    assert df.agg(sum_money("x")).first()[0] == 1.9
