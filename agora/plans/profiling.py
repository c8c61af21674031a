"""Profiles and summaries over the raw exports, as loaded (repeated rows included).

Every profile is one pass per table: a single global aggregate computes all
of a table's counts together, and ``unpivot`` turns the wide row into the long
``(table, column, count)`` form. Results are tiny and never depend on data
size beyond the scan itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.columns import cents, money, month_start, ntz_literal, ratio
from agora.sources.raw import Raw
from agora.sources.schemas import TABLES

DATE_FLOOR = dt.datetime(2015, 1, 1)

# Columns profiled for NULLs, per table.
NULL_PROFILE_COLUMNS = {
    "orders_dataset": (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "order_items_dataset": ("order_id", "product_id", "seller_id", "price", "freight_value"),
    "order_payments_dataset": ("order_id", "payment_type", "payment_value"),
    "order_reviews_dataset": ("review_id", "order_id", "review_score", "review_comment_title", "review_comment_message"),
    "products_dataset": (
        "product_id", "product_category_name", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm",
    ),
}

# Date columns checked for placeholder values before the floor, per table.
DATE_COLUMNS = {
    "orders_dataset": (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "order_reviews_dataset": ("review_creation_date", "review_answer_timestamp"),
    "order_items_dataset": ("shipping_limit_date",),
}

# Row key shown for a raw row of each table in date-floor listings.
ROW_KEYS = {
    "orders_dataset": ("order_id",),
    "order_reviews_dataset": ("review_id", "|", "order_id"),
    "order_items_dataset": ("order_id", "-", "order_item_id"),
}

# Key of each table in the duplicate profile; a composite key is NULL when any part is.
DUPLICATE_KEYS = {
    "orders_dataset": ("order_id",),
    "customers_dataset": ("customer_id",),
    "products_dataset": ("product_id",),
    "sellers_dataset": ("seller_id",),
    "order_items_dataset": ("order_id", "-", "order_item_id"),
}

# (child table, child column, parent table, parent column) links for orphan counts.
ORPHAN_LINKS = (
    ("order_items_dataset", "order_id", "orders_dataset", "order_id"),
    ("order_payments_dataset", "order_id", "orders_dataset", "order_id"),
    ("order_reviews_dataset", "order_id", "orders_dataset", "order_id"),
    ("orders_dataset", "customer_id", "customers_dataset", "customer_id"),
    ("order_items_dataset", "product_id", "products_dataset", "product_id"),
    ("order_items_dataset", "seller_id", "sellers_dataset", "seller_id"),
)


def _row_key(parts: Sequence[str]) -> Column:
    """Concatenate key columns with literal separators; NULL when any column is NULL."""
    cols = [F.col(p).cast("string") if i % 2 == 0 else F.lit(p) for i, p in enumerate(parts)]
    return cols[0] if len(cols) == 1 else F.concat(*cols)


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _long_counts(df: DataFrame, table: str, exprs: Mapping[str, Column], value_name: str,
                 extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One aggregate over ``df`` computing every ``exprs``, returned as long rows per column."""
    aggs = [e.cast("long").alias(name) for name, e in exprs.items()]
    extra = dict(extra or {})
    aggs += [e.alias(k) for k, e in extra.items()]
    wide = df.agg(*aggs)
    long = wide.unpivot(list(extra), list(exprs), "column_name", value_name)
    return long.select(F.lit(table).alias("table_name"), "column_name", *extra, value_name)


# --------------------------------------------------------------------------- #
def duplicate_profile(raw: Raw) -> DataFrame:
    """Rows, distinct non-NULL keys and surplus rows for the main exports."""
    frames = []
    for table, parts in DUPLICATE_KEYS.items():
        key = _row_key(parts)
        frames.append(
            raw.table(table).agg(
                F.count(F.lit(1)).alias("total_rows"), F.countDistinct(key).alias("unique_keys")
            ).select(
                F.lit(table).alias("table_name"),
                "total_rows",
                "unique_keys",
                (F.col("total_rows") - F.col("unique_keys")).alias("duplicates"),
            )
        )
    return _union_all(frames)


def null_profile(raw: Raw) -> DataFrame:
    """NULL counts per listed column, with each table's row count (long form)."""
    frames = []
    for table, cols in NULL_PROFILE_COLUMNS.items():
        exprs = {c: F.count(F.when(F.col(c).isNull(), 1)) for c in cols}
        long = _long_counts(raw.table(table), table, exprs, "null_count",
                            extra={"total_rows": F.count(F.lit(1))})
        frames.append(long.select("table_name", "column_name", "total_rows", "null_count"))
    return _union_all(frames)


def orphan_profile(raw: Raw) -> DataFrame:
    """Child rows whose key has no parent (a NULL key is an orphan) per link, plus a total."""
    frames = []
    for child, ccol, parent, pcol in ORPHAN_LINKS:
        parents = raw.table(parent).select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        kids = raw.table(child).select(F.col(ccol).alias("_k"))
        orphans = kids.join(parents, "_k", "left_anti")
        frames.append(orphans.agg(F.count(F.lit(1)).alias("orphans")).select(
            F.lit(child).alias("child"), F.lit(parent).alias("parent"), "orphans"))
    links = _union_all(frames)
    total = links.agg(F.sum("orphans").cast("long").alias("orphans")).select(
        F.lit("TOTAL").alias("child"), F.lit("ALL").alias("parent"), "orphans")
    return links.unionByName(total)


def milestone_gaps(orders: DataFrame) -> DataFrame:
    """Among orders with a delivery time: those missing approval and carrier handoff."""
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull())
    return delivered.agg(
        F.count(F.when(F.col("order_approved_at").isNull(), 1)).alias("null_order_approved_at"),
        F.count(F.when(F.col("order_delivered_carrier_date").isNull(), 1)).alias("null_order_delivered_carrier_date"),
    )


def date_floor_counts(raw: Raw, floor: dt.datetime = DATE_FLOOR) -> DataFrame:
    """Placeholder dates earlier than ``floor`` per date column, with a grand total."""
    frames = []
    for table, cols in DATE_COLUMNS.items():
        exprs = {c: F.count(F.when(F.col(c) < ntz_literal(floor), 1)) for c in cols}
        frames.append(_long_counts(raw.table(table), table, exprs, "n_before"))
    per_column = _union_all(frames)
    total = per_column.agg(F.sum("n_before").cast("long").alias("n_before")).select(
        F.lit("ALL").alias("table_name"), F.lit("TOTAL").alias("column_name"), "n_before")
    return per_column.unionByName(total)


def date_floor_rows(raw: Raw, floor: dt.datetime = DATE_FLOOR, n: int = 10) -> DataFrame:
    """Up to ``n`` smallest row keys per table among rows with a date before ``floor``."""
    frames = []
    for table, cols in DATE_COLUMNS.items():
        df = raw.table(table)
        # least() skips NULLs, so the earliest listed date of the row.
        earliest = F.least(*[F.col(c) for c in cols]) if len(cols) > 1 else F.col(cols[0])
        hits = df.where(earliest < ntz_literal(floor)).select(
            _row_key(ROW_KEYS[table]).alias("row_key"), earliest.alias("earliest_date"))
        per_key = hits.groupBy("row_key").agg(F.min("earliest_date").alias("earliest_date"))
        frames.append(
            per_key.orderBy("row_key").limit(n).select(F.lit(table).alias("table_name"), "row_key", "earliest_date")
        )
    return _union_all(frames)


def anomaly_drilldown(raw: Raw) -> DataFrame:
    """Orders delivered without approval or carrier time, with their related detail.

    The selection is applied first, so the six lookups only touch the few
    anomalous orders; the child tables fan out per order by design.
    """
    o = raw.orders.where(
        F.col("order_delivered_customer_date").isNotNull()
        & (F.col("order_approved_at").isNull() | F.col("order_delivered_carrier_date").isNull())
    )
    return (
        o.join(raw.customers, "customer_id", "left")
        .join(raw.order_reviews, "order_id", "left")
        .join(raw.order_payments, "order_id", "left")
        .join(raw.order_items, "order_id", "left")
        .join(raw.products, "product_id", "left")
        .join(raw.sellers, "seller_id", "left")
    )


def table_census(raw: Raw, layer: str = "raw") -> DataFrame:
    """Row and column counts of every raw table."""
    frames = [
        raw.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count",
            F.lit(len(TABLES[name])).cast("long").alias("column_count"))
        for name in TABLES
    ]
    return _union_all(frames)


def total_rows(raw: Raw) -> DataFrame:
    """Number of raw tables and their summed row count."""
    return table_census(raw).agg(
        F.count(F.lit(1)).alias("table_count"), F.sum("row_count").cast("long").alias("total_rows"))


def table_preview(orders: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` orders in key order, all columns as loaded."""
    return orders.orderBy(F.asc_nulls_last("order_id")).limit(n)


# --------------------------------------------------------------------------- #
# Notebook summaries on the raw exports
# --------------------------------------------------------------------------- #
def status_counts(orders: DataFrame) -> DataFrame:
    """Frequency of each stored status string, most frequent first."""
    return (
        orders.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.desc("order_count"), F.asc_nulls_last("order_status"))
    )


def monthly_delivered(orders: DataFrame) -> DataFrame:
    """Delivered order rows per purchase month on the raw export, ascending."""
    return (
        orders.where(F.col("order_status") == "delivered")
        .groupBy(month_start("order_purchase_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("month")
    )


def monthly_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment revenue of delivered orders per purchase month; the mean is per payment row.

    Payments are reduced to one row per order first; each order row then
    stands for its payment rows, so the result equals the row-level left join.
    """
    per_order = payments.groupBy("order_id").agg(
        F.sum(cents("payment_value")).alias("_cents"), F.count("payment_value").alias("_n"))
    d = orders.where(F.col("order_status") == "delivered").select("order_id", "order_purchase_timestamp")
    j = d.join(per_order, "order_id", "left")
    return (
        j.groupBy(month_start("order_purchase_timestamp").alias("month"))
        .agg(
            F.countDistinct("order_id").alias("order_count"),
            money(F.sum("_cents")).alias("total_revenue"),
            (ratio(F.sum("_cents"), F.sum("_n")) / F.lit(100.0)).alias("avg_order_value"),
        )
        .orderBy("month")
    )


def business_summary(raw: Raw) -> DataFrame:
    """One row over delivered orders left-joined to items, payments and reviews.

    The row-level join repeats each payment per item and review of its order.
    Instead of materializing that product, every table is reduced to per-order
    counts and sums, and each order's contribution is weighted by the number of
    rows the other tables would have produced; distinct counts come from semi
    joins. The figures equal those of the fanned-out join exactly.
    """
    d = raw.orders.where(F.col("order_status") == "delivered")
    items = raw.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("i_rows"), F.sum(cents("price")).alias("i_cents"), F.count("price").alias("i_n"))
    pays = raw.order_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("p_rows"), F.sum(cents("payment_value")).alias("p_cents"),
        F.count("payment_value").alias("p_n"))
    revs = raw.order_reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("r_rows"), F.sum("review_score").alias("r_sum"), F.count("review_score").alias("r_n"))
    per_order = d.groupBy("order_id").agg(F.count(F.lit(1)).alias("o_rows"), F.max("customer_id").alias("cid"))
    j = per_order.join(items, "order_id", "left").join(pays, "order_id", "left").join(revs, "order_id", "left")
    one = F.lit(1)
    o = F.col("o_rows")
    wi = F.greatest(F.coalesce("i_rows", F.lit(0)), one)
    wp = F.greatest(F.coalesce("p_rows", F.lit(0)), one)
    wr = F.greatest(F.coalesce("r_rows", F.lit(0)), one)
    keys = d.select("order_id")
    di = raw.order_items.join(keys, "order_id", "left_semi")
    dr = raw.order_reviews.join(keys, "order_id", "left_semi")
    # One global aggregate over three row kinds (orders, items, reviews), each
    # kind filling only its own columns, replaces joining single-row results.
    nul = F.lit(None)
    rows = (
        j.select(
            F.col("order_id").alias("oid"), "cid",
            (F.col("p_cents") * o * wi * wr).alias("rev"), (F.col("p_n") * o * wi * wr).alias("rev_n"),
            (F.col("i_cents") * o * wp * wr).alias("price"), (F.col("i_n") * o * wp * wr).alias("price_n"),
            (F.col("r_sum") * o * wi * wp).alias("score"), (F.col("r_n") * o * wi * wp).alias("score_n"),
            nul.cast("string").alias("pid"), nul.cast("string").alias("sid"), nul.cast("string").alias("rid"))
        .unionByName(di.select(
            nul.cast("string").alias("oid"), nul.cast("string").alias("cid"),
            *[nul.cast("long").alias(c) for c in ("rev", "rev_n", "price", "price_n", "score", "score_n")],
            F.col("product_id").alias("pid"), F.col("seller_id").alias("sid"), nul.cast("string").alias("rid")))
        .unionByName(dr.select(
            nul.cast("string").alias("oid"), nul.cast("string").alias("cid"),
            *[nul.cast("long").alias(c) for c in ("rev", "rev_n", "price", "price_n", "score", "score_n")],
            nul.cast("string").alias("pid"), nul.cast("string").alias("sid"), F.col("review_id").alias("rid")))
    )
    return rows.agg(
        F.countDistinct("oid").alias("total_orders"),
        F.countDistinct("cid").alias("total_customers"),
        F.countDistinct("pid").alias("total_products"),
        F.countDistinct("sid").alias("total_sellers"),
        money(F.sum("rev")).alias("total_revenue"),
        (ratio(F.sum("rev"), F.sum("rev_n")) / F.lit(100.0)).alias("avg_order_value"),
        (ratio(F.sum("price"), F.sum("price_n")) / F.lit(100.0)).alias("avg_item_price"),
        F.countDistinct("rid").alias("total_reviews"),
        ratio(F.sum("score"), F.sum("score_n")).cast("double").alias("avg_review_score"),
    )


def review_sample(order_reviews: DataFrame, longer_than: int = 20, n: int = 5, seed: int = 42) -> DataFrame:
    """``n`` lowest-scored reviews with a message over ``longer_than`` characters, random within a score.

    The random order is a seeded hash of the row, so the pick is repeatable for
    a seed and needs no shuffle beyond the bounded top-k.
    """
    candidates = order_reviews.where(
        F.col("review_comment_message").isNotNull() & (F.length("review_comment_message") > longer_than))
    shuffle_key = F.xxhash64(F.lit(seed), "review_id", "order_id")
    return candidates.orderBy(F.asc_nulls_last("review_score"), shuffle_key, "review_id", "order_id").limit(n).select(
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message")
