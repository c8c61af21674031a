"""The warehouse: wires the raw exports to the seventeen models.

``Warehouse`` builds each model on first access and remembers the DataFrame,
so a report that needs ``fct_orders`` and ``dim_products`` shares the staging
plans both depend on. Nothing is computed until an action runs.

``publish`` writes every model under its layer (``staging``, ``intermediate``,
``marts``) as catalog tables, or registers temporary views, and reports row
counts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.plans import intermediate as I
from agora.plans import marts as M
from agora.plans import staging as S
from agora.session import has_checkpoint_dir, saved
from agora.sources.raw import Raw, export_files, load_raw
from agora.sources.tables import replace_table


#: Exports, in bytes of all tables together, for each bucket of the models keyed by order; and most buckets.
BUCKET_BYTES, MOST_BUCKETS = 32 << 20, 4096


class Warehouse:
    """Lazily built models over one set of raw exports."""

    def __init__(self, raw: Raw, *, as_of: dt.date = I.DEFAULT_AS_OF, built_at: dt.datetime | None = None):
        self.raw = raw
        self.spark: SparkSession = raw.spark
        self.as_of = as_of
        self.built_at = built_at
        self._saved_files: list[str] = []
        self._used: set[str] = set()

    # staging ------------------------------------------------------------- #
    @cached_property
    def stg_customers(self) -> DataFrame:
        return S.stg_customers(self.raw.customers)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return S.stg_sellers(self.raw.sellers)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return S.stg_orders(self.raw.orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return S.stg_order_items(self.raw.order_items)

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return S.stg_order_payments(self.raw.order_payments)

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return S.stg_order_reviews(self.raw.order_reviews)

    @cached_property
    def stg_products(self) -> DataFrame:
        return S.stg_products(self.raw.products, self.raw.category_translation)

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return S.stg_geolocation(self.raw.geolocation)

    # order roll-ups ------------------------------------------------------ #
    @cached_property
    def order_item_totals(self) -> DataFrame:
        return I.order_item_totals(self.stg_order_items)

    @cached_property
    def order_payment_totals(self) -> DataFrame:
        return I.order_payment_totals(self.stg_order_payments)

    @cached_property
    def latest_review(self) -> DataFrame:
        return I.latest_review(self.stg_order_reviews)

    @cached_property
    def order_review_stats(self) -> DataFrame:
        return I.order_review_stats(self.stg_order_reviews)

    # intermediate -------------------------------------------------------- #
    @cached_property
    def order_enriched(self) -> DataFrame:
        return I.order_enriched(self.stg_orders, self.stg_customers, self.order_item_totals, self.order_review_stats)

    @cached_property
    def int_customer_orders(self) -> DataFrame:
        return I.customer_order_measures(self.order_enriched, self.as_of)

    @cached_property
    def customer_scores(self) -> DataFrame:
        """Customer measures with RFM columns attached (NULL for unscored people).

        Ranking people reads their measures several times, and so do the
        models that follow. They are computed once if there is a folder to
        save them in.
        """
        measures = self.int_customer_orders
        if "int_customer_orders" in self._used or not has_checkpoint_dir(self.spark):
            return I.score_customers(measures)
        measures = saved(measures, "customer-measures")
        self._saved_files = measures.inputFiles()
        return I.score_customers(measures)

    def is_intact(self) -> bool:
        """Whether the files that the models read besides the exports are still there."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        for path in map(hadoop.Path, self._saved_files[:1]):
            if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
                return False
        return True

    @cached_property
    def int_rfm_scores(self) -> DataFrame:
        return I.rfm_scores(self.customer_scores)

    @cached_property
    def int_product_performance(self) -> DataFrame:
        return I.int_product_performance(
            self.stg_products, self.stg_order_items, self.stg_orders, self.order_review_stats
        )

    @cached_property
    def int_seller_performance(self) -> DataFrame:
        return I.int_seller_performance(
            self.stg_sellers, self.stg_order_items, self.stg_orders, self.order_review_stats
        )

    # marts --------------------------------------------------------------- #
    @cached_property
    def dim_customers(self) -> DataFrame:
        return M.dim_customers(I.representative_customer(self.stg_customers), self.customer_scores, self.built_at)

    @cached_property
    def dim_products(self) -> DataFrame:
        return M.dim_products(self.int_product_performance, self.built_at)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return M.dim_sellers(self.int_seller_performance, self.built_at)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return M.fct_orders(
            self.stg_orders,
            self.stg_customers,
            self.order_item_totals,
            self.order_payment_totals,
            self.latest_review,
            self.built_at,
        )

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return M.fct_order_items(self.stg_order_items, self.stg_orders, self.stg_customers, self.built_at)

    # publishing ---------------------------------------------------------- #
    MODELS = {
        "staging": (
            "stg_customers",
            "stg_sellers",
            "stg_orders",
            "stg_order_items",
            "stg_order_payments",
            "stg_order_reviews",
            "stg_products",
            "stg_geolocation",
        ),
        "intermediate": (
            "int_customer_orders",
            "int_rfm_scores",
            "int_product_performance",
            "int_seller_performance",
        ),
        "marts": ("dim_customers", "dim_products", "dim_sellers", "fct_orders", "fct_order_items"),
    }

    #: Models that others join and group by order.
    BY_ORDER = frozenset({"stg_orders", "stg_order_items", "stg_order_payments", "stg_order_reviews"})

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use(self, name: str, saved: DataFrame) -> None:
        """Let the models that are not built yet read ``saved`` instead of computing ``name``."""
        self.__dict__[name] = saved
        self._used.add(name)
        if name == "int_rfm_scores":
            self.__dict__["customer_scores"] = I.with_scores(self.int_customer_orders, saved)


_PLANS: dict[tuple, Warehouse] = {}


def warehouse(spark: SparkSession, data_dir: str, **kwargs) -> Warehouse:
    """The warehouse over the exports in ``data_dir``.

    Without options, the model plans are kept for as long as the session and
    the folder's files stay the same: building them costs thousands of JVM
    calls. A file that is added, removed or changed gives a new warehouse, and so
    does a cleared checkpoint folder.
    """
    if kwargs:
        return Warehouse(load_raw(spark, data_dir), **kwargs)
    session = id(spark._jsparkSession)
    key = (session, data_dir, export_files(spark, data_dir))
    wh = _PLANS.get(key)
    if wh is None or wh.spark._jsparkSession is not spark._jsparkSession or not wh.is_intact():
        for old in [old for old in _PLANS if old[:2] == key[:2]]:
            del _PLANS[old]
        wh = _PLANS[key] = Warehouse(load_raw(spark, data_dir))
    return wh


def order_buckets(raw: Raw) -> int:
    """How many buckets the models keyed by order have: a power of two that follows the size of the exports."""
    size = sum(length for _, length, _ in export_files(raw.spark, raw.data_dir))
    return min(1 << (size // BUCKET_BYTES).bit_length(), MOST_BUCKETS)


def keep_by_order(wh: Warehouse, *, database: str = "by_order") -> Warehouse:
    """Save the models keyed by order once, for all models of ``wh`` that join and group them by order."""
    buckets = order_buckets(wh.raw)
    for name in sorted(Warehouse.BY_ORDER):
        wh.use(name, replace_table(wh.model(name), database, f"{name}_{uuid.uuid4().hex}", source=wh.raw.data_dir,
                                   key="order_id", buckets=buckets))
    return wh


def publish(wh: Warehouse, *, mode: str = "table", layers: tuple[str, ...] = ("staging", "intermediate", "marts"),
            prefix: str = "", models: Collection[str] | None = None) -> DataFrame:
    """Publish every model, or those named in ``models``, under its layer: ``layer, model_name, row_count``.

    ``mode='table'`` writes each model as ``<layer>.<model>`` (replacing earlier
    builds, so a rerun gives the same tables). Later models read the published
    upstream tables, so shared work is done once. ``mode='view'`` registers
    temporary views named ``<layer>_<model>`` without computing anything but
    the row counts.
    """
    spark = wh.spark
    buckets = order_buckets(wh.raw)
    rows = []
    for layer in layers:
        for name in Warehouse.MODELS[layer]:
            if models is not None and name not in models:
                continue
            df = wh.model(name)
            if mode == "table":
                published = replace_table(df, f"{prefix}{layer}", name, source=wh.raw.data_dir,
                                          key="order_id" if name in Warehouse.BY_ORDER else None, buckets=buckets)
                wh.use(name, published)
                count = published.count()
            elif mode == "view":
                df.createOrReplaceTempView(f"{prefix}{layer}_{name}")
                count = df.count()
            else:
                raise ValueError(f"unknown mode {mode!r}")
            rows.append((layer, name, int(count)))
    return spark.createDataFrame(rows, "layer string, model_name string, row_count long")
