"""Sequence operators over many small partitions equal a plain pass over each person's events."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from agora.operators.sequences import gap_sessions, previous_in_sequence, value_periods


def events(spark):
    # Made-up purchase events: one very active person plus many occasional ones,
    # with gaps around the 30-day threshold and repeated timestamps.
    rng = random.Random(5)
    start = dt.datetime(2017, 1, 1)
    rows = []
    t = start
    for i in range(600):
        t += dt.timedelta(days=rng.choice([0, 1, 5, 29, 30, 31, 45]), seconds=rng.choice([0, 1]))
        rows.append(("hot", f"h{i:04d}", t, float(i % 7)))
    for p in range(120):
        t = start + dt.timedelta(days=rng.randint(0, 300))
        for j in range(rng.randint(1, 5)):
            t += dt.timedelta(days=rng.choice([0, 10, 30, 31, 60]))
            rows.append((f"p{p:03d}", f"o{p:03d}_{j}", t, 1.5))
    return spark.createDataFrame(rows, "person string, order_key string, ts timestamp_ntz, value double")


def by_person(df):
    people = {}
    for row in sorted(df.collect(), key=lambda r: (r["person"], r["ts"], r["order_key"])):
        people.setdefault(row["person"], []).append(row)
    return people


@pytest.mark.parametrize("rows_per_partition", [50, 1_000_000])
def test_previous_row_of_each_person(spark, rows_per_partition):
    df = events(spark)
    expected = [(*row, before and before["order_key"], before and before["ts"])
                for rows in by_person(df).values() for before, row in zip([None, *rows], rows, strict=False)]
    found = previous_in_sequence(df, "person", ["ts", "order_key"], ["order_key", "ts"],
                                 rows_per_partition=rows_per_partition)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


@pytest.mark.parametrize("rows_per_partition", [37, 1_000_000])
def test_sessions_end_at_long_gaps(spark, rows_per_partition):
    df, gap = events(spark), 30 * 24 * 3600
    expected = []
    for person, rows in by_person(df).items():
        last = None
        for row in rows:
            if last is None or (row["ts"] - last).total_seconds() > gap:
                expected.append([person, row["ts"], row["ts"], 0, 0.0])
            last = expected[-1][2] = row["ts"]
            expected[-1][3] += 1
            expected[-1][4] += row["value"]
    found = gap_sessions(df, "person", "ts", "order_key", "value", gap, rows_per_partition=rows_per_partition)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected))


def test_a_gap_of_exactly_the_limit_continues_a_session(spark):
    gap = 30 * 24 * 3600
    two = spark.createDataFrame([("a", "1", dt.datetime(2018, 1, 1), 1.0), ("a", "2", dt.datetime(2018, 1, 31), 1.0),
                                 ("a", "3", dt.datetime(2018, 3, 2, 0, 0, 1), 1.0)],
                                "person string, order_key string, ts timestamp_ntz, value double")
    assert [r["order_count"] for r in gap_sessions(two, "person", "ts", "order_key", "value", gap)
            .orderBy("session_start").collect()] == [2, 1]


@pytest.mark.parametrize("rows_per_partition", [50, 1_000_000])
def test_periods_of_equal_values(spark, rows_per_partition):
    df = events(spark).select("*", F.when(F.crc32("order_key") % 5 > 0, F.floor(F.dayofyear("ts") / 60)).alias("home"))
    expected = set()
    for person, rows in by_person(df).items():
        runs = []
        for row in rows:
            if not runs or runs[-1][0] != row["home"]:
                runs.append([row["home"], row["ts"], 0])
            runs[-1][2] += 1
        ends = [start for _, start, _ in runs[1:]] + [None]
        expected |= {(person, n, home, start, end, count)
                     for n, ((home, start, count), end) in enumerate(zip(runs, ends, strict=True), 1)}
    found = value_periods(df, "person", ["ts", "order_key"], ["home"], rows_per_partition=rows_per_partition).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
