"""Column expressions: money and date helpers, and the business rules."""

from agora.functions.columns import (
    calendar_days,
    cents,
    cents_mean_half_up,
    mean_money,
    money,
    month_start,
    pct_half_up,
    sum_money,
)
from agora.functions.rules import (
    ACCEPTED_ORDER_STATUSES,
    customer_tier,
    has_text,
    payment_label,
    performance_tier,
    review_tier,
    rfm_segment,
    sales_tier,
    sentiment,
)

__all__ = [
    "ACCEPTED_ORDER_STATUSES",
    "calendar_days",
    "cents",
    "cents_mean_half_up",
    "customer_tier",
    "has_text",
    "mean_money",
    "money",
    "month_start",
    "payment_label",
    "pct_half_up",
    "performance_tier",
    "review_tier",
    "rfm_segment",
    "sales_tier",
    "sentiment",
    "sum_money",
]
