"""Data quality: declared data tests and the raw quarantine.

Data tests
    Four generic kinds, each a function returning the violating rows:
    ``unique`` (non-NULL values occurring more than once), ``not_null`` (NULL
    rows), ``accepted_values`` (distinct non-NULL values outside a list) and
    ``relationships`` (child rows whose non-NULL key has no parent). A test
    passes when it returns no rows. ``run_data_tests`` evaluates a list of
    tests and reports one row per test. All ``not_null`` and
    ``accepted_values`` tests of a table take one pass over it; only the rows
    that fail a test are then looked up and stored.

Quarantine
    Raw rows are checked against ordered rules; each bad row is set aside with
    the first rule it breaks, and every raw row lands in exactly one of the
    clean and quarantine tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.rules import (
    ACCEPTED_ORDER_STATUSES,
    CUSTOMER_TIERS,
    PERFORMANCE_TIERS,
    SALES_TIERS,
    SEGMENTS,
)
from agora.session import saved
from agora.sources.raw import Raw
from agora.sources.schemas import TABLES
from agora.sources.tables import replace_table


# --------------------------------------------------------------------------- #
# Generic tests
# --------------------------------------------------------------------------- #
def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (case and spaces matter), with counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no ``parent.field`` of equal value."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    kids = child.where(F.col(column).isNotNull())
    return kids.join(keys, kids[column] == keys["_parent_key"], "left_anti").select(
        F.col(column).alias("from_field"))


@dataclass(frozen=True)
class DataTest:
    table: str
    column: str
    kind: str
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.table}_{self.column}".lower()

    def broken(self) -> Column | None:
        """Whether a row fails the test, for kinds that judge every row by itself."""
        if self.kind == "not_null":
            return F.col(self.column).isNull()
        if self.kind == "accepted_values":
            return F.col(self.column).isNotNull() & ~F.col(self.column).isin(list(self.values))
        return None

    def failures(self, tables: dict[str, DataFrame]) -> DataFrame:
        df = tables[self.table]
        if self.kind == "unique":
            return check_unique(df, self.column)
        if self.kind == "not_null":
            return check_not_null(df, self.column)
        if self.kind == "accepted_values":
            return check_accepted_values(df, self.column, self.values)
        if self.kind == "relationships":
            return check_relationships(df, self.column, tables[self.parent], self.parent_field)
        raise ValueError(self.kind)


def _u(table, column):
    return DataTest(table, column, "unique")


def _nn(table, *columns):
    return [DataTest(table, c, "not_null") for c in columns]


def _av(table, column, values):
    return DataTest(table, column, "accepted_values", tuple(values))


def _rel(table, column, parent, field):
    return DataTest(table, column, "relationships", parent=parent, parent_field=field)


SCORES = (1, 2, 3, 4, 5)

# The warehouse's declared tests: five raw tables and nine models.
WAREHOUSE_TESTS: tuple[DataTest, ...] = tuple(
    [_u("customers_dataset", "customer_id")]
    + _nn("customers_dataset", "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_state")
    + [_u("orders_dataset", "order_id")]
    + _nn("orders_dataset", "order_id", "customer_id", "order_status", "order_purchase_timestamp")
    + [_av("orders_dataset", "order_status", ACCEPTED_ORDER_STATUSES),
       _rel("orders_dataset", "customer_id", "customers_dataset", "customer_id")]
    + _nn("order_items_dataset", "order_id", "order_item_id", "product_id", "seller_id")
    + [_rel("order_items_dataset", "order_id", "orders_dataset", "order_id")]
    + [_u("products_dataset", "product_id")] + _nn("products_dataset", "product_id")
    + [_u("sellers_dataset", "seller_id")] + _nn("sellers_dataset", "seller_id")
    + [_u("int_customer_orders", "customer_unique_id")]
    + _nn("int_customer_orders", "customer_unique_id", "total_orders", "total_revenue")
    + [_u("int_rfm_scores", "customer_unique_id")]
    + _nn("int_rfm_scores", "customer_unique_id", "recency_score", "frequency_score", "monetary_score",
          "customer_segment")
    + [_av("int_rfm_scores", "recency_score", SCORES), _av("int_rfm_scores", "frequency_score", SCORES),
       _av("int_rfm_scores", "monetary_score", SCORES), _av("int_rfm_scores", "customer_segment", SEGMENTS)]
    + [_u("int_product_performance", "product_id")]
    + _nn("int_product_performance", "product_id", "category_english")
    + [_u("int_seller_performance", "seller_id")] + _nn("int_seller_performance", "seller_id")
    + [_u("dim_customers", "customer_key")] + _nn("dim_customers", "customer_key")
    + [_av("dim_customers", "customer_segment", SEGMENTS), _av("dim_customers", "customer_tier", CUSTOMER_TIERS)]
    + [_u("dim_products", "product_key")] + _nn("dim_products", "product_key", "category_english")
    + [_av("dim_products", "sales_tier", SALES_TIERS)]
    + [_u("dim_sellers", "seller_key")] + _nn("dim_sellers", "seller_key")
    + [_av("dim_sellers", "performance_tier", PERFORMANCE_TIERS)]
    + [_u("fct_orders", "order_key")]
    + _nn("fct_orders", "order_key", "customer_key", "order_status", "order_value", "purchased_at")
    + [_av("fct_orders", "order_status", ACCEPTED_ORDER_STATUSES),
       _rel("fct_orders", "customer_key", "dim_customers", "customer_key")]
    + [_u("fct_order_items", "order_item_key")]
    + _nn("fct_order_items", "order_item_key", "order_key", "customer_key", "product_key", "seller_key",
          "total_price")
    + [_rel("fct_order_items", "order_key", "fct_orders", "order_key"),
       _rel("fct_order_items", "customer_key", "dim_customers", "customer_key"),
       _rel("fct_order_items", "product_key", "dim_products", "product_key"),
       _rel("fct_order_items", "seller_key", "dim_sellers", "seller_key")]
)


def tests_of(tables: Iterable[str], tests: Sequence[DataTest] = WAREHOUSE_TESTS) -> list[DataTest]:
    """The declared tests of the given tables."""
    chosen = set(tables)
    return [test for test in tests if test.table in chosen]


def _met_by_all_rows(df: DataFrame, tests: Sequence[DataTest]) -> set[DataTest]:
    """Those of a table's row-by-row tests that no row fails, by one aggregate."""
    counts = df.agg(*(F.count_if(test.broken()).alias(str(n)) for n, test in enumerate(tests))).first()
    return {test for test, failing in zip(tests, counts, strict=True) if not failing}


def run_data_tests(tables: dict[str, DataFrame], tests: Sequence[DataTest] = WAREHOUSE_TESTS, *,
                   store_database: str | None = "test_results", parallelism: int = 8) -> DataFrame:
    """Evaluate ``tests``; store the violating rows of failing ones; one result row per test.

    Failing rows are written as ``<store_database>.<test name>``, several tests
    at a time, and counted from there. A passing test gets an empty table, so
    that none shows failures of an earlier run. With ``store_database=None``
    nothing is stored.
    """
    spark: SparkSession = next(iter(tables.values())).sparkSession
    if store_database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{store_database}`")
    by_row: dict[str, list[DataTest]] = {}
    for test in tests:
        if test.broken() is not None:
            by_row.setdefault(test.table, []).append(test)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        passed = set().union(*pool.map(lambda table: _met_by_all_rows(tables[table], by_row[table]), by_row))

        def run(test: DataTest) -> tuple:
            failing = test.failures(tables)
            if test in passed:
                failing = failing.limit(0)
            if store_database:
                failing = replace_table(failing, store_database, test.name)
            n = 0 if test in passed else failing.count()
            return (test.table, test.column, test.kind, int(n), n == 0)

        rows = list(pool.map(run, tests))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, check_name string, failures long, passed boolean")


# --------------------------------------------------------------------------- #
# Quarantine
# --------------------------------------------------------------------------- #
# Rows per chunk when repeated copies are expanded back into rows.
COPY_CHUNK = 10_000


def expand_copies(groups: DataFrame, copies: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Emit ``copies`` rows for each group row, spreading large groups over many tasks.

    A group with millions of copies is first cut into chunks of at most
    ``chunk`` rows; the chunks are redistributed round-robin and only then
    expanded, so no single task writes a hot group on its own.
    """
    n = F.col(copies)
    chunked = groups.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long")))
    ).withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    spread = chunked.repartition(F.col("_chunk"), *[F.col(c) for c in groups.columns[:1]])
    return spread.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_size").cast("long")))).drop(
        "_chunk", "_size", "_i", copies)


def _unknown(df: DataFrame, column: str, parent: DataFrame, field: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(field).alias(f"{flag}_key")).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, df[column] == keys[f"{flag}_key"], "left").drop(f"{flag}_key").withColumn(
        flag, F.col(flag).isNull())


def _orders_reasons() -> Column:
    return (
        F.when(F.col("order_id").isNull() | F.col("customer_id").isNull(), "null_key")
        .when(~F.col("order_status").isin(list(ACCEPTED_ORDER_STATUSES)) | F.col("order_status").isNull(), "bad_status")
        .when(F.col("_no_customer"), "orphan")
    )


def quarantine_table(raw: Raw, table: str) -> tuple[DataFrame, DataFrame]:
    """Split one raw table into (clean rows, quarantined rows with ``reason``)."""
    df = raw.table(table)
    cols = list(TABLES[table].fieldNames())
    # Exact repeats: one group per distinct row, partially aggregated on the map side.
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    first = groups
    if table == "orders_dataset":
        first = _unknown(first, "customer_id", raw.customers, "customer_id", "_no_customer")
        reason = _orders_reasons()
    elif table == "order_items_dataset":
        first = _unknown(first, "order_id", raw.orders, "order_id", "_no_order")
        first = _unknown(first, "product_id", raw.products, "product_id", "_no_product")
        first = _unknown(first, "seller_id", raw.sellers, "seller_id", "_no_seller")
        reason = F.when(F.col("_no_order") | F.col("_no_product") | F.col("_no_seller"), "orphan")
    elif table == "order_payments_dataset":
        first = _unknown(first, "order_id", raw.orders, "order_id", "_no_order")
        reason = F.when(F.col("_no_order"), "orphan")
    elif table == "order_reviews_dataset":
        first = _unknown(first, "order_id", raw.orders, "order_id", "_no_order")
        score = F.col("review_score")
        reason = F.when(score.isNull() | (score < 1) | (score > 5), "bad_score").when(F.col("_no_order"), "orphan")
    else:
        raise ValueError(f"no quarantine rules for {table}")
    # Clean rows, bad rows and copies all come from the judged rows, so these are computed once.
    judged = saved(first.withColumn("reason", reason).select(*cols, "reason", "_copies"), f"judged-{table}")
    clean = judged.where(F.col("reason").isNull()).drop("reason", "_copies")
    copies = expand_copies(judged.select(*cols, (F.col("_copies") - 1).alias("_extra")), "_extra")
    quarantined = judged.where(F.col("reason").isNotNull()).drop("_copies").unionByName(
        copies.select(*cols).withColumn("reason", F.lit("duplicate")))
    return clean, quarantined


QUARANTINED_TABLES = ("orders_dataset", "order_items_dataset", "order_payments_dataset", "order_reviews_dataset")


def run_quarantine(raw: Raw, *, clean_database: str = "clean", quarantine_database: str = "quarantine",
                   tables: Sequence[str] = QUARANTINED_TABLES) -> DataFrame:
    """Write clean and quarantine tables for each raw table; rows per (table, reason)."""
    spark = raw.spark
    counts = []
    for table in tables:
        clean, quarantined = quarantine_table(raw, table)
        replace_table(clean, clean_database, table)
        counts.append(
            replace_table(quarantined, quarantine_database, table).groupBy("reason").agg(
                F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "reason", "row_count")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
