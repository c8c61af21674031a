"""Distances between sources compared with sums over every term."""

from __future__ import annotations

import random
import re
from collections import Counter

from agora.llm import source_divergence as module
from agora.llm.source_divergence import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = {code: code + 32 for code in range(65, 91)}


def brute_force(rows: list[tuple], least_docs: int, top: int = 50) -> set[tuple]:
    counts: dict[tuple, Counter] = {}
    holders: dict[str, Counter] = {}
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(UPPER))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        holders.setdefault(lang or "", Counter()).update(set(terms))
    found = set()
    for lang, docs in holders.items():
        kept = [term for term, having in docs.items() if having >= least_docs]
        sources = {source: group for (of, source), group in counts.items() if of == lang}

        def shares(group: Counter) -> dict[str, int]:
            total = sum(group[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10**9 * (group[term] + 5) // total for term in kept}

        whole = shares(sum(sources.values(), Counter()))
        for source, group in sources.items():
            own = shares(group)
            pairs = [(-sum(abs(own[term] - theirs[term]) for term in kept), other.encode())
                     for other, theirs in ((other, shares(sources[other])) for other in sources if other != source)]
            terms = [(whole[term] - own[term], term.encode()) for term in kept if group[term] and own[term] > whole[term]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in
                          enumerate(values, 1)}
    return found


def test_distances_and_marks_equal_sums_over_every_term(spark, monkeypatch):
    chosen = random.Random(8)
    words = ["The", "the", "É", "é", "año", "x", "😀", "naïve", "don't", "a1b", "A_b"] + [f"{'qz'[n % 2] * n}" for n in range(1, 150)]
    rows = [(" ".join(chosen.choices(words, weights=range(len(words), 0, -1), k=chosen.randrange(60))),
             chosen.choice(["en", "en", "de", None]), chosen.choice(["a", "b", "c", "ü", None])) for _ in range(600)]
    rows += [(None, "en", "a"), ("", "fr", "a"), ("seldom", "fr", "b"), (None, None, "no terms"), ("12 34", "en", "digits")]
    rows += [("the same text", "en", "copies")] * 50
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows],
                                 "text string, lang string, source string, term long, n long")
    for block_rows in (500_000, 40):
        monkeypatch.setattr(module, "_BLOCK_ROWS", block_rows)
        found = source_divergence(docs, least_docs=10).collect()
        assert len(found) == len(set(found)) and {tuple(row) for row in found} == brute_force(rows, 10)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence(docs).collect() == []
