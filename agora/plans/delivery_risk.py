"""The risk, at purchase, that an order arrives after its estimated date.

A logistic regression learns from orders that were due and delivered before a
cut-off date. Its features are what the shop knows when the order is placed:
how many days were promised, what was ordered, and how sellers and routes had
done so far. That history is taken as of each order's own purchase day, and
never after the cut-off, so nothing that happens later can change a prediction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.columns import calendar_days
from agora.operators.history import totals_before
from agora.session import saved

CUTOFF = dt.date(2018, 5, 1)
LAST_DAY = dt.date(2018, 8, 31)
FEATURES = ("promised_days", "spare_days", "seller_late_share", "items", "sellers", "freight")
#: Deliveries as the whole shop made them that count beside a seller's or route's own.
_PRIOR = 20


def _share(part: str, whole: str, shop: F.Column) -> F.Column:
    """A mean over the events of a key, drawn towards the shop's where there are few."""
    return (F.col(part) + _PRIOR * shop) / (F.col(whole) + _PRIOR)


def purchase_features(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame,
                      cutoff: dt.date = CUTOFF) -> DataFrame:
    """One row per order with ``FEATURES``, known on its purchase day and before ``cutoff``.

    Where an order has several sellers, the one with the least spare time and
    the one with the greatest share of late deliveries count.
    """
    placed = orders.join(customers.select("customer_id", F.col("state").alias("to_state")), "customer_id", "left").select(
        "order_id", "to_state", F.least(F.to_date("purchased_at"), F.lit(cutoff)).alias("day"),
        calendar_days("estimated_delivery_date", "purchased_at").alias("promised_days"),
        F.to_date("customer_delivered_at").alias("delivered_on"),
        calendar_days("customer_delivered_at", "purchased_at").alias("taken_days"),
        F.col("is_late_delivery").cast("long").alias("late"))
    parcels = (
        items.groupBy("order_id", "seller_id").agg(F.count("*").alias("items"), F.sum("freight_price").alias("freight"))
        .join(sellers.select("seller_id", F.col("state").alias("from_state")), "seller_id", "left")
        .join(placed, "order_id").fillna("", ["from_state", "to_state"]).withColumn("shop", F.lit(1)))
    # Each history reads the parcels twice, as deliveries and as purchases.
    parcels = saved(parcels, "parcels")
    delivered = parcels.where(F.col("delivered_on") < F.lit(cutoff)).drop("day").select(
        "*", F.col("delivered_on").alias("day"), F.lit(1).cast("long").alias("parcels"))
    known = parcels
    for name, keys in (("shop", ["shop"]), ("seller", ["seller_id"]), ("route", ["from_state", "to_state"])):
        totals = totals_before(delivered, parcels, keys, "day", ["parcels", "late", "taken_days"])
        known = known.join(totals.select(*keys, "day", *(F.col(total).alias(f"{name}_{total}") for total in
                                                         ("parcels", "late", "taken_days"))), [*keys, "day"])
    shop_late = F.coalesce(F.try_divide("shop_late", "shop_parcels"), F.lit(0.0))
    shop_days = F.coalesce(F.try_divide("shop_taken_days", "shop_parcels"), F.lit(0.0))
    spare = F.col("promised_days") - _share("route_taken_days", "route_parcels", shop_days)
    by_order = known.groupBy("order_id").agg(
        F.min(spare).alias("spare_days"), F.max(_share("seller_late", "seller_parcels", shop_late)).alias("seller_late_share"),
        F.sum("items").alias("items"), F.count("*").alias("sellers"), F.sum("freight").alias("freight"))
    return placed.select("order_id", "promised_days").join(by_order, "order_id", "left").select(
        "order_id", *(F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name) for name in FEATURES))


def late_delivery_risk(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame, *,
                       cutoff: dt.date = CUTOFF, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Delivered orders purchased from ``cutoff`` to ``last_day``: ``order_key, is_late, late_probability``."""
    bought, arrived = F.to_date("purchased_at"), F.to_date("customer_delivered_at")
    done = orders.where((F.col("order_status") == "delivered") & F.col("customer_delivered_at").isNotNull())
    # Of orders that are not due yet, only the fast ones have arrived, which would teach too low a risk.
    learnt = done.where((arrived < F.lit(cutoff)) & (F.to_date("estimated_delivery_date") < F.lit(cutoff)))
    asked = done.where(bought.between(F.lit(cutoff), F.lit(last_day)))
    labels = learnt.select("order_id", "is_late_delivery", F.lit(True).alias("learnt")).union(
        asked.select("order_id", "is_late_delivery", F.lit(False)))
    rows = saved(purchase_features(orders, customers, items, sellers, cutoff).join(labels, "order_id").withColumn(
        "label", F.col("is_late_delivery").cast("double")), "purchases")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001),
    ]).fit(rows.where("learnt"))
    return model.transform(rows.where("NOT learnt")).select(
        F.col("order_id").alias("order_key"), F.col("is_late_delivery").alias("is_late"),
        vector_to_array("probability")[1].alias("late_probability"))
