"""Publishing over leftovers of earlier sessions, late files, changed files and renamed columns."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from agora import jobs
from agora.plans import intermediate as I
from agora.plans.warehouse import warehouse
from agora.sources.ingest import ingest_new_files
from agora.sources.raw import SchemaMismatch
from agora.sources.schemas import TABLES
from agora.sources.tables import replace_table, table_source
from tests.fixtures import base_frames


def test_replace_table_over_files_of_an_earlier_session(spark):
    first = spark.range(3)
    assert replace_table(first, "again", "numbers").count() == 3
    spark.sql("DROP TABLE again.numbers")  # a new session knows no table, but the files are still there
    assert replace_table(spark.range(5), "again", "numbers").count() == 5
    assert replace_table(spark.range(2), "again", "numbers").count() == 2
    assert replace_table(spark.range(2).withColumn("more", F.lit("x")), "again", "numbers").columns == ["id", "more"]


def test_tables_with_one_key_meet_without_a_shuffle(spark):
    rows = spark.range(100).select(F.col("id").cast("string").alias("order_id"), F.lit("x").alias("value"))
    for _ in range(2):
        one, other = (replace_table(rows, "keyed", name, source="made up", key="order_id", buckets=4) for name in "ab")
    joined = one.join(other.hint("merge"), "order_id").groupBy("order_id").count()
    assert joined.where("count = 1").count() == 100
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert table_source(spark, "keyed", "a") == "made up"
    assert replace_table(rows.limit(3), "keyed", "a").count() == 3


def test_late_files_are_loaded_once(spark, sf0001, tmp_path):
    landing = tmp_path / "landing" / "sellers_dataset"
    for day in ("new", "old"):
        os.makedirs(landing / day)
        shutil.copy(os.path.join(sf0001, "sellers_dataset.parquet"), landing / day / "part.parquet")
    ten_days_ago = (landing / "new" / "part.parquet").stat().st_mtime - 10 * 86400
    os.utime(landing / "old" / "part.parquet", (ten_days_ago, ten_days_ago))
    rows = spark.read.parquet(os.path.join(sf0001, "sellers_dataset.parquet")).count()
    for _ in range(2):
        loaded = ingest_new_files(spark, str(tmp_path / "landing"), str(tmp_path / "state"), tables=["sellers_dataset"],
                                  database="late_files")
        assert loaded.first().row_count == 2 * rows


def test_warehouse_follows_its_files(spark, sf0001, tmp_path):
    data = tmp_path / "exports"
    data.mkdir()
    for name in TABLES:
        os.makedirs(data / f"{name}.parquet")
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), data / f"{name}.parquet" / "a.parquet")
    sellers = warehouse(spark, str(data)).stg_sellers
    assert warehouse(spark, str(data)).stg_sellers is sellers
    before = sellers.count()
    added = spark.createDataFrame([("f" * 32, "01001", "sao paulo", "SP")], TABLES["sellers_dataset"])
    added.coalesce(1).write.mode("append").parquet(str(data / "sellers_dataset.parquet"))
    assert warehouse(spark, str(data)).stg_sellers.count() == before + 1


def test_a_renamed_column_raises(spark, sf0001, tmp_path):
    for name in TABLES:
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    sellers = spark.read.parquet(os.path.join(sf0001, "sellers_dataset.parquet"))
    os.makedirs(tmp_path / "renamed")
    for name in TABLES:
        if name != "sellers_dataset":
            shutil.copy(tmp_path / f"{name}.parquet", tmp_path / "renamed" / f"{name}.parquet")
    sellers.withColumnRenamed("seller_city", "city").write.parquet(str(tmp_path / "renamed" / "sellers_dataset.parquet"))
    with pytest.raises(SchemaMismatch):
        warehouse(spark, str(tmp_path / "renamed")).stg_sellers.count()


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2018, 3, day, hour)


@pytest.fixture
def small_exports(spark, tmp_path) -> str:
    for name, rows in base_frames().items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_two_snapshots_share_the_totals_of_orders(spark, small_exports, monkeypatch):
    computed = []
    enriched = I.order_enriched
    monkeypatch.setattr(I, "order_enriched", lambda *tables: computed.append(tables) or enriched(*tables))
    # u1 bought in January and February, u2 in September; u3 has only a canceled order, of March.
    found = jobs.segment_transitions(spark, small_exports, dt.date(2018, 1, 31), dt.date(2018, 3, 31)).collect()
    assert len(computed) == 1
    assert sorted((row[0] is not None, row[1] is not None, row[2]) for row in found) == [
        (False, False, 1), (True, True, 1)]


def test_views_read_orders_that_were_staged_once(spark, small_exports):
    counts = {row.model_name: row.row_count for row in jobs.publish_models_as_views(spark, small_exports).collect()}
    assert len(counts) == 17 and counts["fct_orders"] == 4 and counts["fct_order_items"] == 5
    for model in ("marts_fct_orders", "marts_fct_order_items", "staging_stg_orders"):
        files = spark.table(model).inputFiles()
        assert files and not any("/orders_dataset.parquet" in file for file in files)
