"""As-of totals: what was known about a key before a given day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_before(events: DataFrame, asked: DataFrame, keys: Sequence[str], day: str,
                  measures: Sequence[str]) -> DataFrame:
    """Sums of ``measures`` over all events of a key on earlier days, for every key and day in ``asked``.

    Returns ``*keys, day, *measures``, one row for each; 0 where there was no
    event. Events are first summed by key and day, so a running total has one
    row per day, however many events a key has.
    """
    columns = [*keys, day]
    daily = events.groupBy(*columns).agg(*(F.sum(name).alias(name) for name in measures))
    questions = asked.select(*columns).distinct().select(
        "*", *(F.lit(0).cast(daily.schema[name].dataType).alias(name) for name in measures), F.lit(True).alias("_asked"))
    earlier = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    both = (daily.withColumn("_asked", F.lit(False)).unionByName(questions).groupBy(*columns)
            .agg(*(F.sum(name).alias(name) for name in measures), F.max("_asked").alias("_asked")))
    return both.select(*columns, "_asked", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name)
                                             for name in measures)).where("_asked").drop("_asked")
