"""Late-delivery risk: as-of totals, quality on later orders, and no influence of later facts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agora.functions.columns import ntz_literal
from agora.operators.history import totals_before
from agora.plans.delivery_risk import CUTOFF, late_delivery_risk, purchase_features
from agora.plans.warehouse import warehouse


def day(n: int) -> dt.date:
    return dt.date(2018, 1, n)


def test_totals_count_earlier_days_only(spark):
    events = spark.createDataFrame([("a", day(1), 2), ("a", day(1), 3), ("a", day(4), 1), ("b", day(2), 7)],
                                   "key string, day date, n long")
    asked = spark.createDataFrame([("a", day(1)), ("a", day(2)), ("a", day(4)), ("a", day(5)), ("a", day(5)),
                                   ("b", day(1)), ("c", day(9))], "key string, day date")
    assert {tuple(row) for row in totals_before(events, asked, ["key"], "day", ["n"]).collect()} == {
        ("a", day(1), 0), ("a", day(2), 5), ("a", day(4), 5), ("a", day(5), 6), ("b", day(1), 0), ("c", day(9), 0)}


@pytest.fixture(scope="module")
def tables(spark, sf001):
    wh = warehouse(spark, sf001)
    return wh.stg_orders, wh.stg_customers, wh.stg_order_items, wh.stg_sellers


@pytest.fixture(scope="module")
def predicted(tables):
    return {row.order_key: row for row in late_delivery_risk(*tables).collect()}


def test_predictions_tell_late_orders(tables, predicted):
    late = [row.late_probability for row in predicted.values() if row.is_late]
    punctual = [row.late_probability for row in predicted.values() if not row.is_late]
    ahead = sum((a > b) + (a == b) / 2 for a in late for b in punctual)
    assert ahead / len(late) / len(punctual) >= 0.75
    known = tables[0].where((F.col("order_status") == "delivered") & (F.to_date("customer_delivered_at") < F.lit(CUTOFF)))
    share = known.agg(F.avg(F.col("is_late_delivery").cast("int"))).first()[0]

    def error(probability) -> float:
        return sum((probability(row) - row.is_late) ** 2 for row in predicted.values())

    assert error(lambda row: row.late_probability) < error(lambda row: share)


def test_later_facts_change_no_prediction(tables, predicted):
    orders, *rest = tables
    later = F.to_date("customer_delivered_at") >= F.lit(CUTOFF)
    moment = ntz_literal(dt.datetime(2019, 1, 1))
    # Made-up outcomes: everything delivered after the cut-off arrives in 2019, and late.
    changed = orders.withColumns({
        "customer_delivered_at": F.when(later, moment).otherwise(F.col("customer_delivered_at")),
        "carrier_delivered_at": F.when(F.to_date("carrier_delivered_at") >= F.lit(CUTOFF), moment).otherwise(
            F.col("carrier_delivered_at")),
        "is_late_delivery": later | F.col("is_late_delivery")})
    found = late_delivery_risk(changed, *rest).collect()
    assert len(found) == len(predicted) and all(row.is_late for row in found)
    assert max(abs(row.late_probability - predicted[row.order_key].late_probability) for row in found) < 1e-9


def test_histories_do_not_compute_the_parcels_again(tables):
    orders, customers, items, sellers = tables
    paths = purchase_features(orders, customers, items, sellers).inputFiles()
    assert any("/parcels-" in path for path in paths) and not any("order_items" in path for path in paths)
