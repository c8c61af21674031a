"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.session import new_folder, saved

__all__ = ["new_folder", "saved", "small"]


def small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark a saved table of narrow rows for broadcast if it has at most ``rows``; a larger one is joined by shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
