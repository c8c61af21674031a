"""Exact co-occurrence counting of item pairs within baskets, with bounded work per basket.

A basket with ``k`` distinct items holds ``k * (k - 1) / 2`` pairs. Emitting
them all is fine for ordinary baskets but not for a basket holding a large
share of all rows. Baskets are therefore split at ``max_items``:

- small baskets (at most ``max_items`` distinct items) emit their pairs;
- a pair inside a large basket only matters if some other basket holds it
  too. Pairs shared by two large baskets come from the intersection of their
  item sets, and pairs that also occur in small baskets are already emitted
  by those. Every candidate pair is then counted exactly: its small-basket
  count plus the number of large baskets holding both items, found by joining
  the candidates to large-basket membership.

Nothing is emitted for a pair that sits in a single large basket only, so a
huge basket costs work proportional to what it shares with others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ITEMS_PER_BASKET = 100


def co_occurring_pairs(membership: DataFrame, basket: str, item: str, *, min_baskets: int = 2,
                       max_items: int = MAX_ITEMS_PER_BASKET) -> DataFrame:
    """``item_a < item_b, baskets``: pairs of distinct items held together by at least ``min_baskets`` baskets."""
    m = membership.select(F.col(basket).alias("_basket"), F.col(item).alias("_item")).where(
        F.col("_item").isNotNull()).distinct()
    sizes = m.groupBy("_basket").agg(F.count(F.lit(1)).alias("_k"))
    tagged = m.join(sizes, "_basket")
    small = tagged.where(F.col("_k") <= max_items).select("_basket", "_item")
    large = tagged.where(F.col("_k") > max_items).select("_basket", "_item")

    def pairs_within(df: DataFrame, group: list[str]) -> DataFrame:
        a = df.select(*group, F.col("_item").alias("item_a"))
        b = df.select(*group, F.col("_item").alias("item_b"))
        return a.join(b, group).where(F.col("item_a") < F.col("item_b"))

    small_counts = pairs_within(small, ["_basket"]).groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("_small"))

    # Items shared by two large baskets, then the pairs inside each shared set.
    l1 = large.select(F.col("_basket").alias("_l1"), "_item")
    l2 = large.select(F.col("_basket").alias("_l2"), "_item")
    shared = l1.join(l2, "_item").where(F.col("_l1") < F.col("_l2"))
    large_shared = pairs_within(shared, ["_l1", "_l2"]).select("item_a", "item_b").distinct()

    candidates = small_counts.select("item_a", "item_b").unionByName(large_shared).distinct()
    in_a = large.select(F.col("_item").alias("item_a"), "_basket")
    in_b = large.select(F.col("_item").alias("item_b"), "_basket")
    large_counts = (
        candidates.join(in_a, "item_a").join(in_b, ["item_b", "_basket"], "left_semi")
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("_large"))
    )
    counted = candidates.join(small_counts, ["item_a", "item_b"], "left").join(
        large_counts, ["item_a", "item_b"], "left")
    total = F.coalesce("_small", F.lit(0)) + F.coalesce("_large", F.lit(0))
    return counted.select("item_a", "item_b", total.cast("long").alias("baskets")).where(
        F.col("baskets") >= min_baskets)
