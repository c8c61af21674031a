"""Loading: declared schemas, failures on bad inputs, reruns, and CSV edge cases."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from agora.sources.ingest import ingest_csv, ingest_raw
from agora.sources.raw import SchemaMismatch, read_csv_table, read_table
from agora.sources.schemas import TABLES


def copy_exports(src: str) -> str:
    """A private copy of the exports that a test may alter."""
    target = tempfile.mkdtemp(prefix="exports-")
    for name in TABLES:
        source, dest = os.path.join(src, f"{name}.parquet"), os.path.join(target, f"{name}.parquet")
        if os.path.isdir(source):
            shutil.copytree(source, dest)
        else:
            shutil.copy(source, dest)
    return target


def test_raw_ingest_counts_and_reruns(spark, sf0001):
    first = {r["table_name"]: r["row_count"] for r in ingest_raw(spark, sf0001, database="raw_rerun").collect()}
    again = {r["table_name"]: r["row_count"] for r in ingest_raw(spark, sf0001, database="raw_rerun").collect()}
    assert first == again == {t: read_table(spark, sf0001, t).count() for t in TABLES}


def test_raw_ingest_fails_on_missing_file(spark, sf0001):
    folder = copy_exports(sf0001)
    shutil.move(os.path.join(folder, "sellers_dataset.parquet"), os.path.join(folder, "sellers_elsewhere.parquet"))
    with pytest.raises(FileNotFoundError):
        ingest_raw(spark, folder, database="raw_missing")


def test_raw_ingest_fails_on_schema_mismatch(spark, sf0001):
    folder = copy_exports(sf0001)
    bad = read_table(spark, sf0001, "sellers_dataset").withColumnRenamed("seller_city", "city")
    target = os.path.join(folder, "sellers_dataset.parquet")
    bad.write.mode("overwrite").parquet(target + ".new")
    os.replace(target, target + ".old")
    os.replace(target + ".new", target)
    with pytest.raises(SchemaMismatch):
        ingest_raw(spark, folder, database="raw_mismatch")


def test_csv_keeps_awkward_values(spark):
    # Made-up review rows: a byte-order mark, a quoted line break, doubled quotes and accents.
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "order_reviews_dataset.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("﻿review_id,order_id,review_score,review_comment_title,review_comment_message,"
                "review_creation_date,review_answer_timestamp\n")
        f.write('r1,o1,5,,"chegou antes do prazo\r\nótimo ""produto""",2018-01-21 00:00:00,2018-01-22 10:30:00\n')
        f.write("r2,o2,,título,,2018-02-14 00:00:00,\n")
    rows = {r["review_id"]: r for r in read_csv_table(spark, path, "order_reviews_dataset").collect()}
    assert rows["r1"]["review_comment_message"] == 'chegou antes do prazo\r\nótimo "produto"'
    assert rows["r1"]["review_score"] == 5 and rows["r2"]["review_score"] is None
    assert rows["r2"]["review_comment_title"] == "título" and rows["r2"]["review_answer_timestamp"] is None


def test_csv_zip_prefix_keeps_leading_zero(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    os.makedirs(os.path.join(folder, "sellers_dataset.csv"))
    with open(os.path.join(folder, "sellers_dataset.csv", "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\n")
        f.write("s1,01037,são paulo,SP\n")  # made-up seller
    counts = {r["table_name"]: r["row_count"] for r in
              ingest_csv(spark, folder, database="raw_csv_test", tables=["sellers_dataset"]).collect()}
    assert counts == {"sellers_dataset": 1}
    assert spark.table("raw_csv_test.sellers_dataset").first()["seller_zip_code_prefix"] == "01037"


def test_csv_header_must_match(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "sellers_dataset.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("seller_id,zip,seller_city,seller_state\ns1,01037,x,SP\n")
    with pytest.raises(SchemaMismatch):
        read_csv_table(spark, path, "sellers_dataset")
