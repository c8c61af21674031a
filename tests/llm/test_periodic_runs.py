"""Periodic runs compared with a search at every distance."""

from __future__ import annotations

import hashlib
import random

from agora.llm.periodic_runs import periodic_runs, run_summary


def brute_force(text: str | None, shortest: int = 24) -> tuple[list[tuple[int, int, int]], str]:
    words = (text or "").encode().split()
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(shortest, 3 * period):
                    found.setdefault((start, at), period)
                start = at - period + 1
    runs = sorted((start, end - start, period) for (start, end), period in found.items())
    cut = {word for start, length, period in runs for word in range(start + period, start + length)}
    return runs, b" ".join(word for at, word in enumerate(words) if at not in cut).decode()


def texts() -> list[str | None]:
    chosen = random.Random(3)

    def words(count: int, kinds: int = 10**6) -> list[str]:
        return [f"w{chosen.randrange(kinds)}" for _ in range(count)]

    rows: list[str | None] = [None, "", " \n ", "one", "a " * 23, "a " * 24, "a\t\na\x0b" * 40, "é x " * 30]
    for period in (1, 2, 3, 7, 8, 9, 10, 12, 13, 14, 19, 20, 31, 47, 100, 333):
        for length in (3 * period - 1, 3 * period, 3 * period + 1, 7 * period + period // 2):
            phrase = words(period)
            rows.append(" ".join(words(chosen.randrange(9)) + (phrase * 8)[:length] + words(chosen.randrange(9))))
    # Runs within runs, neighbours that share words, and texts of two or three different words.
    inner = words(3) * 9 + words(4)
    rows.append(" ".join(inner * 5 + inner[:11]))
    rows.append(" ".join(words(11) * 4 + words(17) * 3 + ["x"] * 50))
    rows += [" ".join(words(chosen.randrange(400), chosen.choice([1, 2, 3]))) for _ in range(60)]
    # The Thue-Morse sequence never repeats anything three times in a row.
    rows.append(" ".join("ab"[bin(n).count("1") % 2] for n in range(5000)))
    return rows


def test_runs_equal_a_search_at_every_distance(spark):
    rows = texts()
    found = periodic_runs(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert ([tuple(run) for run in row.runs], row.collapsed) == brute_force(rows[row.doc_id]), row.doc_id


def test_summary_describes_the_run_with_most_periods(spark):
    rows = ["x " * 30 + "end " + "a b c " * 20, "a b " * 12 + "end " + "c d " * 12, "nothing here", None]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {row.doc_id: row for row in run_summary(periodic_runs(docs)).collect()}
    best = {key: (row.n_runs, row.start, row.length, row.period, row.exponent_milli) for key, row in found.items()}
    assert best == {0: (2, 0, 30, 1, 30000), 1: (2, 0, 24, 2, 12000), 2: (0, None, None, None, None),
                    3: (0, None, None, None, None)}
    assert found[0].runs_sha256 == hashlib.sha256(b"0,30,1\n31,60,3\n").hexdigest()
    assert found[0].collapsed_sha256 == hashlib.sha256(b"x end a b c").hexdigest()
    assert found[3].runs_sha256 == found[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_clashing_names_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 30, "kept out")] * 2, "id long, text string, runs string")
    assert [len(row.runs) for row in periodic_runs(docs, id_col="id").collect()] == [1, 1]
    assert run_summary(periodic_runs(docs.limit(0), id_col="id"), id_col="id").count() == 0
