"""Column helpers shared by the models: money, calendar days, months, rounding.

Money arrives as double with two decimals. Sums are taken in whole cents as
64-bit integers, which keeps them exact and independent of how rows are split
across partitions, and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal, independent of the session and process time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def cents(c: str | Column) -> Column:
    """Money as whole cents (bigint); NULL stays NULL."""
    return F.round(col(c) * 100).cast("long")


def money(c: str | Column) -> Column:
    """Whole cents back to a double amount."""
    return (col(c) / F.lit(100.0)).cast("double")


def sum_money(c: str | Column) -> Column:
    """Exact sum of a money column, as double; NULL when every input is NULL."""
    return money(F.sum(cents(c)))


def mean_money(c: str | Column) -> Column:
    """Mean of a money column computed from the exact cent sum."""
    return (ratio(F.sum(cents(c)), F.count(col(c))) / F.lit(100.0)).cast("double")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def calendar_days(end: str | Column, start: str | Column) -> Column:
    """Whole calendar days from ``start`` to ``end`` (dates of the timestamps), bigint."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start))).cast("long")


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def pct_half_up(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole rounded to 2 places, exact halves up, from integer counts.

    Integer arithmetic avoids binary rounding surprises (100 * 23 / 4000 is
    0.575 exactly and must give 0.58). NULL when ``whole`` is 0 or NULL.
    """
    p = col(part).cast("long")
    w = col(whole).cast("long")
    return F.when(w > 0, ((F.lit(20000) * p + w).cast("long") / (2 * w)).cast("long") / F.lit(100.0))


def cents_mean_half_up(sum_cents: str | Column, n: str | Column) -> Column:
    """Mean of non-negative cent amounts, rounded to whole cents (halves up), as money."""
    s = col(sum_cents).cast("long")
    k = col(n).cast("long")
    return F.when(k > 0, F.floor((2 * s + k) / (2 * k)) / F.lit(100.0))
