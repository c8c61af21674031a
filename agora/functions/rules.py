"""Business rules as column expressions.

Each rule is an ordered ``CASE``: the first matching branch wins. Labels are
case-sensitive and are part of the warehouse's published interface.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agora.functions.columns import col

# Order statuses the source system documents; anything else is a data error.
ACCEPTED_ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)

# Display labels of payment types; any other type (and NULL) is "Other".
PAYMENT_LABELS = {
    "credit_card": "Credit Card",
    "boleto": "Boleto",
    "voucher": "Voucher",
    "debit_card": "Debit Card",
}

# RFM segments, first rule that holds wins; (segment, condition on R, F, M).
SEGMENT_RULES = (
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal Customers", lambda r, f, m: (f >= 4) & (m >= 4)),
    ("Potential Loyalists", lambda r, f, m: (r >= 4) & (f >= 2) & (m >= 2)),
    ("Recent Customers", lambda r, f, m: r >= 4),
    ("Promising", lambda r, f, m: (r >= 3) & (m >= 3)),
    ("Need Attention", lambda r, f, m: (r >= 2) & (f >= 2) & (m >= 2)),
    ("At Risk", lambda r, f, m: (r <= 2) & (f >= 3) & (m >= 3)),
    ("Cannot Lose Them", lambda r, f, m: (r <= 2) & (f >= 4) & (m >= 4)),
    ("Hibernating", lambda r, f, m: (r <= 2) & (f >= 2)),
)
SEGMENT_OTHERWISE = "Lost"
SEGMENTS = tuple(name for name, _ in SEGMENT_RULES) + (SEGMENT_OTHERWISE,)

CUSTOMER_TIERS = ("High Value", "Medium Value", "Low Value")
SALES_TIERS = ("Top Seller", "Good Seller", "Low Seller", "No Sales")
PERFORMANCE_TIERS = ("Top Seller", "High Performer", "Medium Performer", "Low Performer", "No Sales")
REVIEW_TIERS = ("Excellent", "Good", "Average", "Poor", "No Reviews")


# Every label payment_label can produce, in binary string order.
PAYMENT_LABELS_SORTED = tuple(sorted(set(PAYMENT_LABELS.values()) | {"Other"}))


def greatest_payment_label(label: str | Column) -> Column:
    """Aggregate: the greatest payment label in binary string order.

    Labels are aggregated as their position in the sorted label list, so the
    maximum is an integer aggregate (hash-based, combined on the map side)
    rather than a string maximum, which forces a sort-based aggregate.
    """
    ordered = F.array(*[F.lit(x) for x in PAYMENT_LABELS_SORTED])
    position = F.max(F.array_position(ordered, col(label)))
    return F.when(position > 0, F.element_at(ordered, position.cast("int")))


def payment_label(payment_type: str | Column) -> Column:
    c = col(payment_type)
    expr = F
    for raw, label in PAYMENT_LABELS.items():
        expr = expr.when(c == raw, label)
    return expr.otherwise("Other")


def sentiment(score: str | Column) -> Column:
    """Positive for 4 and 5, Neutral for 3, Negative otherwise (NULL included)."""
    s = col(score)
    return F.when(s >= 4, "Positive").when(s == 3, "Neutral").otherwise("Negative")


def has_text(message: str | Column) -> Column:
    """True when the text has a character that is not a Unicode space separator.

    Tabs and line breaks count as content; NULL, empty and all-space text is false.
    """
    return F.coalesce(col(message).rlike(r"[^\p{Zs}]"), F.lit(False))


def rfm_segment(r: str | Column, f: str | Column, m: str | Column) -> Column:
    r, f, m = col(r), col(f), col(m)
    expr = F
    for name, rule in SEGMENT_RULES:
        expr = expr.when(rule(r, f, m), name)
    return expr.otherwise(SEGMENT_OTHERWISE)


def customer_tier(rfm_score: str | Column) -> Column:
    s = col(rfm_score)
    return F.when(s >= 12, "High Value").when(s >= 8, "Medium Value").otherwise("Low Value")


def sales_tier(revenue: str | Column) -> Column:
    v = col(revenue)
    return (
        F.when(v >= 10000, "Top Seller")
        .when(v >= 1000, "Good Seller")
        .when(v > 0, "Low Seller")
        .otherwise("No Sales")
    )


def performance_tier(revenue: str | Column) -> Column:
    v = col(revenue)
    return (
        F.when(v >= 50000, "Top Seller")
        .when(v >= 10000, "High Performer")
        .when(v >= 1000, "Medium Performer")
        .when(v > 0, "Low Performer")
        .otherwise("No Sales")
    )


def review_tier(mean_score: str | Column) -> Column:
    """Tier on the unrounded mean review score; NULL means no reviews."""
    v = col(mean_score)
    return (
        F.when(v.isNull(), "No Reviews")
        .when(v >= 4.5, "Excellent")
        .when(v >= 4.0, "Good")
        .when(v >= 3.0, "Average")
        .otherwise("Poor")
    )
