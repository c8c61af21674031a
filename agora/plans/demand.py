"""Weekly demand per product category, forecast by exponential smoothing.

The forecast is one level per category: a mean of its past weeks in which each
week weighs less than the one after it. How much less is chosen by trying every
candidate on earlier stretches of weeks whose outcome is known. Sums over a
category's weeks are all that this needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The Monday from which demand is forecast.
FIRST_WEEK = dt.date(2018, 7, 2)
WEEKS = 8
#: Shares by which a week's weight falls from one week to the one before it.
DECAYS = (0.03, 0.05, 0.1, 0.2, 0.3)
#: Earlier stretches of weeks on which the candidates are tried.
TRIALS = 4


def weekly_items(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Items sold per category and week (its Monday), orders of any status: ``category_english, week, items``."""
    return (
        items.select("order_id", "product_id")
        .join(orders.select("order_id", F.to_date(F.date_trunc("week", "purchased_at")).alias("week")), "order_id")
        .join(products.select("product_id", "category_english"), "product_id")
        .groupBy("category_english", "week").agg(F.count("*").alias("items")))


def _level(decay: float, ago: Column, history: int) -> Column:
    """The weighted mean of a category's ``history`` weeks; ``ago`` is 0 for the latest one, weeks without sales count."""
    weights = (1 - (1 - decay) ** history) / decay
    return F.coalesce(F.sum(F.when(ago >= 0, F.col("items") * F.pow(F.lit(1 - decay), ago))), F.lit(0.0)) / weights


def _best_decay(past: DataFrame, history: int, weeks: int) -> float:
    """The candidate with the least squared error over earlier stretches; ``past`` has ``ago``, 0 for the latest week."""
    trials = [weeks * n for n in range(1, TRIALS + 1) if history > weeks * n]
    if not trials:
        return DECAYS[0]
    ago, sold = F.col("ago"), F.col("items")
    sums = past.groupBy("category_english").agg(
        *(F.sum(F.when(ago.between(trial - weeks, trial - 1), value)).alias(f"{name}_{trial}")
          for trial in trials for name, value in (("sold", sold), ("squares", sold * sold))),
        *(_level(decay, ago - trial, history - trial).alias(f"level_{n}_{trial}")
          for trial in trials for n, decay in enumerate(DECAYS)))

    def error(n: int, trial: int) -> Column:
        level = F.col(f"level_{n}_{trial}")
        known = F.coalesce(f"squares_{trial}", F.lit(0)) - 2 * level * F.coalesce(f"sold_{trial}", F.lit(0))
        return known + weeks * level * level

    errors = sums.agg(*(sum((F.sum(error(n, trial)) for trial in trials), F.lit(0.0)) for n in range(len(DECAYS)))).first()
    return min(zip(errors, DECAYS, strict=True))[1]


def category_demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame, *,
                             first_week: dt.date = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """Items per category in each of the ``weeks`` from ``first_week``, as sold and as forecast before it.

    Every category of the products has all weeks. Nothing purchased from
    ``first_week`` on has any influence on ``predicted_items``.
    """
    if first_week.weekday():
        raise ValueError(f"{first_week} is not a Monday")
    start = F.lit(first_week)
    weekly = weekly_items(orders, items, products)
    past = weekly.where(F.col("week") < start).withColumn("ago", F.floor(F.datediff(start, "week") / 7) - 1)
    history = (past.agg(F.max("ago")).first()[0] or 0) + 1
    levels = past.groupBy("category_english").agg(
        _level(_best_decay(past, history, weeks), F.col("ago"), history).alias("predicted_items"))
    asked = products.select("category_english").distinct().select("category_english", F.explode(F.array(*(
        F.lit(first_week + dt.timedelta(weeks=n)) for n in range(weeks)))).alias("week"))
    return asked.join(weekly.where(F.col("week") >= start), ["category_english", "week"], "left").join(
        levels, "category_english", "left").select(
        "category_english", "week", F.coalesce("items", F.lit(0)).cast("long").alias("actual_items"),
        F.coalesce("predicted_items", F.lit(0.0)).alias("predicted_items"))
