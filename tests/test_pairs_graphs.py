"""Pair counting, near-duplicate detection and graph components against brute force."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from agora.operators.graph import bipartite_components
from agora.operators.pairs import co_occurring_pairs


def brute_pairs(baskets: dict[str, set[str]], min_baskets: int) -> dict:
    counts = Counter()
    for items in baskets.values():
        counts.update(itertools.combinations(sorted(items), 2))
    return {k: v for k, v in counts.items() if v >= min_baskets}


def test_pairs_with_large_baskets_match_brute_force(spark):
    rng = random.Random(7)
    items = [f"p{i:03d}" for i in range(60)]
    baskets = {f"b{i:03d}": set(rng.sample(items, rng.randint(1, 6))) for i in range(300)}
    # Three large baskets sharing many items with each other and with small ones.
    baskets["big1"] = set(items[:40])
    baskets["big2"] = set(items[20:55])
    baskets["big3"] = set(items[50:60]) | {"solo_a", "solo_b"}
    rows = [(b, i) for b, its in baskets.items() for i in its] + [("b000", None)]
    df = spark.createDataFrame(rows + rows[:5], "basket string, item string")  # repeated rows count once
    got = {(r["item_a"], r["item_b"]): r["baskets"] for r in
           co_occurring_pairs(df, "basket", "item", min_baskets=2, max_items=8).collect()}
    assert got == brute_pairs(baskets, 2)


def test_pairs_single_large_basket_emits_nothing(spark):
    df = spark.createDataFrame([("big", f"x{i}") for i in range(50)], "basket string, item string")
    assert co_occurring_pairs(df, "basket", "item", max_items=10).count() == 0


def _norm_words(text: str) -> list[str]:
    return re.sub(r"\s+", " ", text.lower()).strip().split(" ")


def test_components_match_union_find(spark):
    rng = random.Random(11)
    sellers = [f"s{i:02d}" for i in range(40)]
    edges = [(rng.choice(sellers[:30]), f"u{rng.randint(0, 80):03d}") for _ in range(70)]
    edges += [("s99", "u500")]  # a seller known only from items
    left = spark.createDataFrame([(s,) for s in sellers], "left string")
    e = spark.createDataFrame(edges, "left string, right string")
    labels, buyers = bipartite_components(left, e)

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in sellers + ["s99"]:
        find(("s", s))
    for s, u in edges:
        parent[find(("s", s))] = find(("u", u))
    groups = {}
    for s in sellers + ["s99"]:
        groups.setdefault(find(("s", s)), []).append(s)
    expected = {s: min(g) for g in groups.values() for s in g}
    assert {r["left"]: r["label"] for r in labels.collect()} == expected
    assert {r["right"]: r["label"] for r in buyers.collect()} == {u: expected[s] for s, u in edges}
