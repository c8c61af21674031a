"""Histories of full exports: versions, unchanged rows, repeated loads and stops between two steps."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from agora.plans.snapshots import as_of, history, load_export

FIRST, SECOND, THIRD = dt.date(2018, 8, 1), dt.date(2018, 8, 8), dt.date(2018, 8, 15)


def export(spark, *rows):
    return spark.createDataFrame(list(rows), "id string, status string, amount double")


def versions(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


@pytest.fixture
def name():
    return f"made_up_{uuid.uuid4().hex}"


def test_a_changed_row_starts_a_version_and_null_equals_null(spark, name):
    load_export(export(spark, ("a", "new", None), ("a", "new", None), ("b", None, 1.0), ("c", "new", 2.0)), FIRST, name)
    # A new session goes on from the saved table.
    later = spark.newSession()
    load_export(export(later, ("a", "new", None), ("b", "paid", 1.0), ("d", "new", 3.0)), SECOND, name)
    load_export(export(later, ("a", "new", None), ("b", None, 1.0), ("d", "new", 3.0)), THIRD, name)
    assert versions(history(spark, name)) == versions(spark.createDataFrame([
        ("a", "new", None, FIRST, None), ("b", None, 1.0, FIRST, SECOND), ("b", "paid", 1.0, SECOND, THIRD),
        ("b", None, 1.0, THIRD, None), ("c", "new", 2.0, FIRST, SECOND), ("d", "new", 3.0, SECOND, None),
    ], "id string, status string, amount double, valid_from date, valid_to date"))
    assert versions(as_of(history(spark, name), dt.date(2018, 8, 10))) == [
        ("a", "new", None), ("b", "paid", 1.0), ("d", "new", 3.0)]
    assert as_of(history(spark, name), dt.date(2018, 7, 31)).isEmpty()


def test_an_export_counts_once_and_never_after_a_later_one(spark, name):
    first, second = export(spark, ("a", "new", 1.0)), export(spark, ("a", "paid", 1.0))
    load_export(first, FIRST, name)
    before = versions(load_export(second, SECOND, name))
    assert versions(load_export(second, SECOND, name)) == before
    for late, day in ((first, FIRST), (first, SECOND)):
        with pytest.raises(ValueError, match="already has the export"):
            load_export(late, day, name)
    assert versions(history(spark, name)) == before


def test_a_load_that_stopped_halfway_is_repaired_by_the_next_run(spark, name):
    load_export(export(spark, ("a", "new", 1.0), ("b", "new", 2.0)), FIRST, name)
    table = f"snapshots.{name}"
    current = spark.sql(f"DESCRIBE EXTENDED {table} PARTITION (part = 'current')").where(
        "col_name = 'Location'").first().data_type
    second = export(spark, ("a", "paid", 1.0), ("b", "new", 2.0))
    whole = versions(load_export(second, SECOND, name))
    # As if the load had stopped after adding the ended versions.
    spark.sql(f"ALTER TABLE {table} PARTITION (part = 'current') SET LOCATION '{current}'")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('last_export' = '{FIRST}')")
    assert versions(load_export(second, SECOND, name)) == whole


def test_an_empty_export_ends_everything(spark, name):
    load_export(export(spark), FIRST, name)
    load_export(export(spark, ("a", "new", 1.0)), SECOND, name)
    assert versions(load_export(export(spark), THIRD, name)) == [("a", "new", 1.0, SECOND, THIRD)]
