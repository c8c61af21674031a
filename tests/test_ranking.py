"""Exact n-tiles: selected tile starts give the same as SQL ntile; latest row per key; row numbering."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from agora.operators.ranking import distributed_row_number, exact_ntiles, latest_per_key


def native(df, order_by, n):
    return {r["id"]: r["t"] for r in df.select("id", F.ntile(n).over(Window.orderBy(*order_by)).alias("t")).collect()}


@pytest.mark.parametrize("rows", [1, 3, 5, 7, 14, 999])
def test_selected_tiles_equal_sql_ntile(spark, rows):
    df = spark.createDataFrame([(f"id{i:05d}", i % 2) for i in range(rows)], "id string, v int")
    expected = native(df, ["v", "id"], 5)
    got = exact_ntiles(df, [("t", ["v", "id"])], 5, held=10, sampled=40)
    assert {r["id"]: r["t"] for r in got.collect()} == expected


def test_narrowing_ranges_changes_nothing(spark):
    df = spark.range(5000).select(F.format_string("k%05d", "id").alias("id"), (F.col("id") % 7).alias("v"),
                                  (F.col("id") * 13 % 101).alias("w"))
    specs = [("a", ["v", "id"]), ("b", ["w", "id"])]
    one = {r["id"]: (r["a"], r["b"]) for r in exact_ntiles(df, specs, 5).collect()}
    many = {r["id"]: (r["a"], r["b"]) for r in
            exact_ntiles(df, specs, 5, held=10, sampled=100).collect()}
    assert one == many


def test_equal_metrics_split_by_id(spark):
    df = spark.createDataFrame([(f"u{i}", 1) for i in range(7)], "id string, v int")
    got = exact_ntiles(df, [("t", ["v", "id"])], 5, held=2, sampled=20)
    assert [r["t"] for r in got.orderBy("id").collect()] == [1, 1, 2, 2, 3, 4, 5]


def test_tiles_of_chosen_rows_with_nulls_first(spark):
    df = spark.createDataFrame([(f"u{i}", None if i % 4 == 0 else i / 4, i % 3 > 0) for i in range(300)],
                               "id string, v double, chosen boolean")
    expected = native(df.where("chosen"), ["v", "id"], 5)
    for held in (5, 1000):
        got = exact_ntiles(df, [("t", ["v", "id"])], 5, where=F.col("chosen"), held=held, sampled=30).collect()
        assert {r["id"]: r["t"] for r in got} == {f"u{i}": expected.get(f"u{i}") for i in range(300)}


def test_order_without_a_unique_end_raises(spark):
    with pytest.raises(ValueError, match="unique"):
        exact_ntiles(spark.range(50).select(F.lit(1).alias("v")), [("t", ["v"])], 5, held=5, sampled=10)


def test_row_numbers_are_dense_and_ordered(spark):
    df = spark.range(1234).select(F.format_string("x%04d", (F.col("id") * 7919) % 1234).alias("key"))
    numbered, total = distributed_row_number(df, ["key"], rows_per_partition=100)
    rows = sorted((r["key"], r["row_index"]) for r in numbered.collect())
    assert total == 1234 and [i for _, i in rows] == list(range(1234))


def test_latest_per_key_breaks_ties_by_greater_id(spark):
    df = spark.createDataFrame(
        [("o1", "2018-01-01", "r1", 3), ("o1", "2018-01-01", "r2", 5), ("o2", "2018-01-02", "r3", 1),
         ("o2", "2018-01-01", "r4", 2)], "order_id string, created_at string, review_id string, score int")
    got = {r["order_id"]: r["score"] for r in
           latest_per_key(df, "order_id", ["created_at", "review_id"], ["score"]).collect()}
    assert got == {"o1": 5, "o2": 1}
