"""Nearest vectors compared with plain Python sums."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from agora.llm.exact_search import nearest

VECTORS = "vec_id long, embedding array<float>, label int"


def brute_force(rows: list[tuple], k: int) -> set[tuple]:
    held = [(key, [math.floor(64 * x) for x in vector]) for key, vector, _ in rows
            if vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    found = set()
    for at, (query, asked) in enumerate(held):
        if query % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(asked, vector)), key)
                            for other, (key, vector) in enumerate(held) if other != at)
            found |= {(query, rank, key, -score) for rank, (score, key) in enumerate(scores[:k], 1)}
    return found


def test_every_query_gets_its_best_in_order(spark):
    chosen = random.Random(1)
    rows = [(key, [chosen.choice([0.0, chosen.gauss(0, 0.3)]) for _ in range(12)], 0) for key in range(400)]
    rows += [(key, rows[7][1], 0) for key in range(400, 460)]
    rows += [(460, None, 0), (480, [], 0), (481, [0.5], 0), (500, [0.1, None], 0), (520, [math.nan] * 12, 0),
             (521, [math.inf] * 12, 0), (540, [-3.0e4] * 12, 0)]
    vectors = spark.createDataFrame(rows, VECTORS)
    for block in (16_384, 90):
        found = nearest(vectors, F.col("vec_id") % 20 == 0, block=block).collect()
        assert len(found) == len(set(found)) and {tuple(row) for row in found} == brute_force(rows, 20)


def test_small_tables(spark):
    def found(rows: list[tuple]) -> list[tuple]:
        vectors = spark.createDataFrame(rows, VECTORS)
        return sorted(tuple(row) for row in nearest(vectors, F.col("vec_id") % 20 == 0).collect())

    assert found([]) == found([(20, [1.0], 0)]) == found([(1, [1.0], 0), (None, [1.0], 0)]) == []
    assert found([(20, [1.0], 0), (3, [-1.0], 0), (None, [1.0], 0)]) == [(20, 1, 3, -4096)]
    # A repeated row is another row.
    assert found([(20, [1.0], 0)] * 2) == [(20, 1, 20, 4096)] * 2
