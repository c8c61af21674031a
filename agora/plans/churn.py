"""Active, new, lost and won-back customers per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.columns import month_start, ratio

#: Days without a purchase after which a customer still counts as active.
IDLE_DAYS = 90


def monthly_churn(stg_orders: DataFrame, stg_customers: DataFrame, *, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Customers by state at the end of every month, from that of the first purchase to that of the last.

    A person is lost once their latest purchase, of any status, lies more than
    ``idle_days`` days back at a month's end, and won back by the next one.
    Each purchase day tells by itself in which months that happens, so people
    are never multiplied by months. ``idle_days`` of less than a month would
    lose people within the month of their purchase and raise ``ValueError``.
    """
    if idle_days < 31:
        raise ValueError("customers must stay active for at least 31 days")
    days = stg_orders.join(stg_customers.select("customer_id", "customer_unique_id"), "customer_id").select(
        "customer_unique_id", F.to_date("purchased_at").alias("day")).distinct()
    # A person has at most one row per calendar day, so no window grows with the number of orders.
    person = Window.partitionBy("customer_unique_id").orderBy("day")
    visits = days.select(
        month_start("day").alias("bought_in"), F.lag("day").over(person).isNull().alias("is_first"),
        month_start(F.date_add("day", idle_days + 1)).alias("lost_in"), month_start(F.lead("day").over(person)).alias("back_in"))
    returned = F.col("back_in").isNotNull()
    lost = ~returned | (F.col("lost_in") < F.col("back_in"))

    def event(month: str, new: Column, lost: Column, won: Column) -> Column:
        return F.struct(F.col(month).alias("month"), F.lit(month == "bought_in").alias("bought"),
                        *(flag.cast("long").alias(name) for flag, name in (
                            (new, "new_customers"), (lost, "lost_customers"), (won, "won_back_customers"))))

    no = F.lit(False)
    events = visits.select(F.inline(F.array(
        event("bought_in", F.col("is_first"), no, no), event("lost_in", no, lost, no),
        event("back_in", no, no, lost & returned))))
    changes = ["new_customers", "lost_customers", "won_back_customers"]
    monthly = events.groupBy("month").agg(F.max("bought").alias("bought"), *(F.sum(name).alias(name) for name in changes))
    months = monthly.where("bought").agg(
        F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("months")).select(
        F.explode("months").alias("month"))
    # One row per month from here on.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    new, gone, won = (F.col(name) for name in changes)
    return months.join(monthly, "month", "left").fillna(0, changes).select(
        "month", F.sum(new + won - gone).over(so_far).alias("active_customers"),
        F.sum(gone - won).over(so_far).alias("churned_customers"), *changes,
    ).withColumn("churn_rate", ratio("churned_customers", F.col("active_customers") + F.col("churned_customers")))
