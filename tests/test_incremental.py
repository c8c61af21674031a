"""The incremental order-fact merge equals a full rebuild and is idempotent."""

from __future__ import annotations

import copy
import datetime as dt
import tempfile

from agora.plans import incremental
from agora.plans.incremental import build_versioned, upsert_fct_orders
from agora.plans.warehouse import Warehouse
from tests.fixtures import base_frames, raw_of

CUTOFF = dt.datetime(2018, 2, 1)


def split_batches(rows: dict) -> tuple[dict, dict]:
    """Early orders with their buyer rows, items and payments, plus early reviews; everything else later."""
    early_orders = [r for r in rows["orders_dataset"] if r[3] < CUTOFF]
    early_ids = {r[0] for r in early_orders}
    early_buyers = {r[1] for r in early_orders}
    first = copy.deepcopy(rows)
    first["orders_dataset"] = early_orders
    first["customers_dataset"] = [r for r in rows["customers_dataset"] if r[0] in early_buyers]
    first["order_items_dataset"] = [r for r in rows["order_items_dataset"] if r[0] in early_ids]
    first["order_payments_dataset"] = [r for r in rows["order_payments_dataset"] if r[0] in early_ids]
    first["order_reviews_dataset"] = [r for r in rows["order_reviews_dataset"] if r[5] < CUTOFF]
    second = copy.deepcopy(rows)
    for name in ("orders_dataset", "customers_dataset", "order_items_dataset", "order_payments_dataset",
                 "order_reviews_dataset"):
        second[name] = [r for r in rows[name] if r not in first[name]]
    return first, second


def test_merge_equals_full_build_and_repeats_cleanly(spark):
    rows = base_frames()
    # A made-up late review of the early order o1, so the merge must update an existing row.
    rows["order_reviews_dataset"].append(
        ("r5", "o1", 2, None, "demorou", dt.datetime(2018, 3, 1), dt.datetime(2018, 3, 2)))
    first, second = split_batches(rows)
    assert any(r[1] == "o1" for r in second["order_reviews_dataset"])
    root = tempfile.mkdtemp(prefix="fct-")
    table = "incremental_test.fct_orders"
    build_versioned(Warehouse(raw_of(spark, first)).fct_orders, table, root)
    everything, changes = raw_of(spark, rows), raw_of(spark, second)
    once = upsert_fct_orders(spark, table, root, everything, changes).drop("created_at")
    expected = Warehouse(everything).fct_orders.drop("created_at")
    assert once.count() == expected.count() == once.select("order_key").distinct().count()
    assert once.exceptAll(expected).count() == 0 and expected.exceptAll(once).count() == 0
    assert once.where("order_key = 'o1'").first()["review_score"] == 2
    twice = upsert_fct_orders(spark, table, root, everything, changes).drop("created_at")
    assert twice.exceptAll(expected).count() == 0 and expected.exceptAll(twice).count() == 0


def files_by_month(spark, table) -> dict[str, set[str]]:
    rows = spark.table(table).select("order_month", "_metadata.file_path").distinct().collect()
    return {month: {row.file_path for row in rows if row.order_month == month} for month in {row.order_month for row in rows}}


def test_merge_rewrites_only_months_with_changed_orders(spark):
    rows = base_frames()
    root, table = tempfile.mkdtemp(prefix="fct-"), "incremental_months.fct_orders"
    build_versioned(Warehouse(raw_of(spark, rows)).fct_orders, table, root)
    before = files_by_month(spark, table)
    assert set(before) == {"2018-01", "2018-02", "2018-03", "2018-09"}
    # A made-up late review of an order in March, and a made-up order in a month without any.
    late = ("r9", "o4", 4, None, None, dt.datetime(2018, 4, 1), None)
    added = ("o9", "c3", "created", dt.datetime(2018, 12, 1), None, None, None, dt.datetime(2018, 12, 20))
    changes = {name: [] for name in rows} | {"order_reviews_dataset": [late], "orders_dataset": [added]}
    rows["order_reviews_dataset"].append(late)
    rows["orders_dataset"].append(added)
    merged = upsert_fct_orders(spark, table, root, raw_of(spark, rows), raw_of(spark, changes))
    assert merged.where("order_key = 'o4'").first()["review_score"] == 4 and merged.count() == 5
    after = files_by_month(spark, table)
    assert {month for month in after if after[month] != before.get(month)} == {"2018-03", "2018-12"}

    # An order whose purchase is corrected moves to its other month.
    moved = (*added[:3], dt.datetime(2018, 9, 30), *added[4:])
    rows["orders_dataset"][-1] = moved
    merged = upsert_fct_orders(spark, table, root, raw_of(spark, rows),
                               raw_of(spark, {name: [] for name in rows} | {"orders_dataset": [moved]}))
    assert merged.count() == 5 and set(files_by_month(spark, table)) == set(before)


def test_merge_looks_for_changed_orders_once(spark, monkeypatch):
    seen = []
    restricted = incremental._restricted
    monkeypatch.setattr(incremental, "_restricted", lambda sources, orders: seen.append(orders) or restricted(sources, orders))
    rows = base_frames()
    root, table = tempfile.mkdtemp(prefix="fct-"), "incremental_once.fct_orders"
    build_versioned(Warehouse(raw_of(spark, rows)).fct_orders, table, root)
    upsert_fct_orders(spark, table, root, raw_of(spark, rows), raw_of(spark, rows))
    assert all("/affected-orders-" in path for path in seen[0].inputFiles()) and seen[0].inputFiles()
