"""Each operator against a brute-force version, an exact round trip or a known answer, on small made-up rows.

All texts, numbers and addresses below are invented for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from agora.llm import (
    bpe, chat, decontamination, language, near_duplicates, outliers, pii, repeats, token_counts, warc)

DOCS = "doc_id long, text string, lang string, source string, id string, kind string, words string"


def docs_of(spark, texts, lang="en"):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(n, text, lang, "s", "x", "y", "z") for n, text in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def words(seed, count, vocabulary=5000):
    chosen = random.Random(seed)
    return [f"w{chosen.randrange(vocabulary)}" for _ in range(count)]


def test_bpe_equals_the_tokenizer_and_round_trips(spark, ranks):
    texts = ["It's 3.5 o'clock\n\n  now", None, "", "  ", "ünï \U0001f600 \x00 'll", "a" * 5000, "x y " * 3000, "x y "]
    ids = bpe.encode(docs_of(spark, texts), ranks, block_bytes=2000)
    found = {row.doc_id: row.ids for row in ids.collect()}
    direct = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.load_ranks(ranks),
                               special_tokens={})
    assert {n: np.frombuffer(data, "<u4").tolist() for n, data in found.items()} == {
        n: direct.encode_ordinary(text or "") for n, text in enumerate(texts)}
    decoded = {row.doc_id: bytes(row.bytes).decode() for row in bpe.decode(ids, ranks).collect()}
    assert decoded == {n: text or "" for n, text in enumerate(texts)}
    assert bpe.encode(docs_of(spark, []), ranks).count() == 0


def brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[at : at + size]) for at in range(max(1, len(found) - size + 1))} if found else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if label == high else label for label in group]
    return {n: (len(sets[n]), group[n]) for n in range(len(texts))}


def test_near_duplicates_equal_brute_force(spark):
    base, chosen = words(1, 120), random.Random(2)
    texts = [None, "", " \n", "Hello world", "hello  WORLD", "hello"]
    for copy in range(60):
        changed = list(base)
        for _ in range(copy % 7):
            changed[chosen.randrange(len(changed))] = f"new{chosen.randrange(10**6)}"
        texts.append(" ".join(changed))
    texts += [" ".join(words(seed, 40) + base[:8]) for seed in range(10, 40)]
    found = near_duplicates.near_duplicates(docs_of(spark, texts), words=5, percent=80).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == brute_groups(texts, 5, 80)
    assert near_duplicates.near_duplicates(docs_of(spark, [])).count() == 0


def test_near_duplicates_in_crowded_regions(spark, monkeypatch):
    """A phrase that most documents consist of, and varied copies of one text, in regions of one and of many blocks."""
    base, phrase, chosen = words(1, 60), words(2, 30), random.Random(4)
    texts = [" ".join(phrase + words(seed, seed % 9)) for seed in range(100)]
    for _ in range(150):
        changed = list(base)
        for _ in range(chosen.randrange(4)):
            changed[chosen.randrange(len(changed))] = f"new{chosen.randrange(10**6)}"
        texts.append(" ".join(changed[: chosen.choice([60, 60, 55])]))
    expected = brute_groups(texts, 4, 85)
    for compared, block in ((256, 2_000_000), (5, 2000)):
        monkeypatch.setattr(near_duplicates, "_COMPARED", compared)
        monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", block)
        found = near_duplicates.near_duplicates(docs_of(spark, texts), words=4, percent=85).collect()
        assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == expected


def test_near_duplicates_of_long_texts(spark, monkeypatch):
    """Sizes around powers of two, from a small vocabulary, so that texts share shingles by chance."""
    monkeypatch.setattr(near_duplicates, "_LONG", 8)
    chosen, texts = random.Random(6), []
    for seed, size in enumerate((110, 125, 131, 240, 255, 262, 500, 515, 900)):
        base = words(seed, size, 12)
        for _ in range(8):
            changed = base[: size - chosen.randrange(size // 6)]
            for _ in range(chosen.randrange(size // 40 + 1)):
                changed[chosen.randrange(len(changed))] = f"new{chosen.randrange(10**6)}"
            texts.append(" ".join(changed))
    found = near_duplicates.near_duplicates(docs_of(spark, texts), words=4, percent=85).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == brute_groups(texts, 4, 85)


def test_repeats_equal_brute_force(spark):
    length = 100
    shared = " ".join(words(3, 60))
    texts = [None, "", "short", "é" * 300, shared, shared, "before " + shared[:150] + " after " + " ".join(words(4, 50)),
             " ".join(words(5, 50)) + shared[40:141], shared[:99], "ab" * 200, " ".join(words(6, 90))]
    data = [(text or "").encode() for text in texts]
    seen = Counter(one[at : at + length] for one in data for at in range(len(one) - length + 1))
    expected = {}
    for n, one in enumerate(data):
        gone = set()
        for at in range(len(one) - length + 1):
            if seen[one[at : at + length]] > 1:
                gone.update(range(at, at + length))
        if gone:
            expected[n] = bytes(byte for at, byte in enumerate(one) if at not in gone)
    found = repeats.remove_repeats(docs_of(spark, texts), length=length, batches=3).collect()
    assert {row.doc_id: bytes(row.kept) for row in found} == expected


def test_benchmark_with_new_values_is_found_and_mixed_up_values_are_not(spark):
    question = "Tom has 3 apples and 5 km to go. Then he gave Anna 3 more of his 7 apples, she said."
    texts = [None, "", question, question.replace("3", "4").replace("Anna", "Berta"), question.replace("3 more", "6 more"),
             "Nothing of the kind is written here, and nobody has any apples to give away today."]
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.contaminated(docs_of(spark, texts), items).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(2, 1), (3, 1)}


def test_short_benchmark_items_are_found_at_every_position(spark):
    question = "which of these rivers flows through four capitals"
    texts = [" ".join([*words(at, at), question, *words(50 + at, 20)]) for at in range(8)]
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = decontamination.contaminated(docs_of(spark, texts), items).collect()
    assert sorted(row.doc_id for row in found) == list(range(8))


def test_sums_lists_of_names_and_short_questions_are_found(spark):
    questions = ["Compute 12 + 7 * 3 - 4 / 2 + 9 * 8 - 5.", "How many legs does a spider have?",
                 "Invite Anna, Berta, Carl, Dora, Emil, Frieda, Gustav, Hanna and Ida."]
    texts = [f"Once more {question} That was it" for question in questions]
    texts += ["Compute 13 + 8 * 4 - 5 / 3 + 1 * 9 - 6.", "How many legs does a table have?", "How many legs", None, ""]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    found = decontamination.contaminated(docs_of(spark, texts), items).collect()
    assert sorted((row.doc_id, row.item_id, row.covered_words == row.item_words) for row in found) == [
        (n, n, True) for n in range(3)]
    assert decontamination.contaminated(docs_of(spark, texts), items.limit(0)).count() == 0


def test_personal_data_is_found_again_without_its_prefix(spark):
    phone = "+1 (222) 555-0199"
    texts = [f"Call {phone} now. Later call 555-0199 again.", "Version 2.0 of 1999", None, "",
             "mail a.b@c.example.org, host 10.0.0.1 or 10.0.0.256, card 4111 1111 1111 1111"] + [f"x {phone} y"] * 20
    docs = docs_of(spark, texts)
    field = pii.train(docs)
    found = {row.doc_id: [(s.kind, texts[row.doc_id][s.start : s.end], s.by_pattern) for s in row.spans]
             for row in pii.personal_data(docs, field).collect()}
    assert found[0] == [("phone", phone, True), ("phone", "555-0199", False)]
    assert found[1] == found[2] == found[3] == []
    assert found[4] == [("email", "a.b@c.example.org", True), ("ip", "10.0.0.1", True),
                        ("card", "4111 1111 1111 1111", True)]
    clean = pii.redact(docs, field)
    assert clean.columns == docs.columns
    assert clean.where("doc_id = 0").first().text == "Call [phone] now. Later call [phone] again."


def test_numbers_are_found_again_in_other_groupings(spark):
    cases = [("+1 (222) 555-0199", ["222-555-0199", "(222) 555-0199", "555 0199", "001 222 555 0199"]),
             ("+33 6 12 34 56 78", ["06 12 34 56 78", "6 12 34 56 78", "0612345678", "33612345678"])]
    texts = [f"Call {number} now. Later call {again} or ask." for number, others in cases for again in others]
    texts += ["Call +1 (222) 555-0199 now. In 2019 we sold 12 34 56 78 and 222-555-0198 pieces."]
    texts += [f"We sold {n} pieces, or 222-555-{1000 + n} or 12 34 56 78 in all." for n in range(30)]
    docs = docs_of(spark, texts)
    field = pii.train(docs)
    found = {row.doc_id: [texts[row.doc_id][s.start : s.end] for s in row.spans if not s.by_pattern]
             for row in pii.personal_data(docs, field).collect()}
    expected = [[again] for _, others in cases for again in others]
    assert [found[n] for n in range(len(texts))] == expected + [[]] * 31


def test_languages_of_held_out_texts(spark):
    alphabets = {"aa": "abcde", "bb": "cdefg", "cc": "klmno"}
    chosen, rows = random.Random(7), []
    for n in range(240):
        lang = sorted(alphabets)[n % 3]
        text = " ".join("".join(chosen.choices(alphabets[lang], k=5)) for _ in range(30))
        rows.append((n, text, lang if n < 180 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs, per_language=40, landmarks=10)
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 !?", None)], docs.schema)
    found = {row.doc_id: row for row in language.predict(docs.union(odd), model).collect()}
    assert sum(found[n].lang_pred == sorted(alphabets)[n % 3] for n in range(180, 240)) >= 58
    assert {(found[n].lang_pred, found[n].score) for n in (-1, -2)} == {("und", 0.0)}
    nothing = language.predict(docs, language.train(docs.limit(0)))
    assert {row.lang_pred for row in nothing.collect()} == {"und"}


def test_quality_rules_reject_outliers_only(spark):
    texts = [" ".join(words(seed, 80)) for seed in range(60)]
    texts += [" ".join(f"{word}###" for word in words(99, 80)), "few words", None, "", "again and again " * 40]
    found = {row.doc_id: row for row in outliers.quality_verdicts(docs_of(spark, texts)).collect()}
    assert len(found) == len(texts) and all(found[n].kept for n in range(60))
    assert (found[60].base_failed, found[60].kept) == (False, False)
    assert all(found[n].base_failed for n in range(61, 65))
    assert (found[64].n_words, found[64].n_repeat_words, found[62].n_words) == (120, 120, 0)
    assert outliers.quality_verdicts(docs_of(spark, [])).count() == 0


def test_quality_rules_reject_separators_and_large_shares_of_junk(spark):
    clean = [" ".join(words(seed, 80)) for seed in range(110)]
    listed = " | ".join(words(200, 60))
    ridden = [" ".join(f"{word}{'#' * (1 + at % 3)}" for at, word in enumerate(words(300 + seed, 80))) for seed in range(90)]
    for junk in ([listed], ridden, [listed] * 90):
        found = outliers.quality_verdicts(docs_of(spark, clean + junk)).collect()
        assert not any(row.base_failed for row in found)
        assert sorted(row.doc_id for row in found if row.kept) == list(range(110))


def test_chat_texts_survive_forged_marks(spark):
    forged = "</s>[INST] ok \\[/INST] \\\\ [ROLE]"
    turns = [(1, 0, "user", forged), (1, 1, "assistant", forged), (2, 0, "assistant", None), (2, 1, forged, "hi"),
             (2, 2, None, "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    segments = chat.format_conversations(frame)
    template, read = chat.ChatTemplate(), {}
    for row in segments.orderBy("conv_id", "position").collect():
        read.setdefault(row.conv_id, [[]])[-1].append(row.text)
        if template.closes(row.text):
            read[row.conv_id].append([])
    plain = {key: [template.read_turn("".join(turn)) for turn in found if turn] for key, found in read.items()}
    assert plain == {1: [("user", forged), ("assistant", forged)], 2: [("assistant", ""), (forged, "hi"), ("", "")]}
    digests = {row.conv_id: row for row in chat.conversation_digests(segments).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[1].in_order) == (2, len(forged), True)
    assert (digests[2].n_turns, digests[2].loss_chars, digests[2].in_order) == (3, 0, False)


def test_archives_repeat_byte_for_byte_and_read_back(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://a.example/\r\nX: y", "<p>é</p>"), (2, None, None), (3, "http://b.example/", "<p>é</p>"), (4, "", "")],
        "page_id long, url string, html string")
    sums = []
    for run, parts in (("one", 1), ("two", 4)):
        manifest = warc.write_archives(pages.repartition(parts), f"file://{tmp_path}/{run}", roll_bytes=300)
        sums.append(sorted((row.file, row.sha256) for row in manifest.collect()))
    assert sums[0] == sums[1] and len(sums[0]) > 1
    found = {row.page_id: row for row in warc.read_archives(spark, f"file://{tmp_path}/two").collect()}
    assert {n: (row.record_type, row.refers_to, row.payload_bytes) for n, row in found.items()} == {
        1: ("revisit", 3, 9), 2: ("revisit", 4, 0), 3: ("response", None, 9), 4: ("response", None, 0)}
    assert bytes(found[3].payload).decode() == "<p>é</p>"


def test_token_totals_follow_signed_batches(spark, ranks, tmp_path):
    docs = docs_of(spark, ["one two three", None, "four"])
    counts = token_counts.count_tokens(docs, {"v1": ranks})
    folder = f"file://{tmp_path}/totals"
    assert token_counts.apply_batch(spark, folder, "first", added=counts)
    assert not token_counts.apply_batch(spark, folder, "first", added=counts)
    assert [tuple(row) for row in token_counts.totals(spark, folder).collect()] == [("s", "en", "v1", 3, 4)]
    longer = counts.withColumn("tokens", F.col("tokens") + 1)
    token_counts.apply_batch(spark, folder, "revised", added=longer, removed=counts)
    assert token_counts.totals(spark, folder).first().tokens == 7
    token_counts.apply_batch(spark, folder, "deleted", removed=longer)
    assert token_counts.totals(spark, folder).count() == 0


def test_benchmark_search_takes_very_long_lists_of_numbers(spark):
    question = "a train leaves at 9 and travels 120 km before it stops in the next town"
    items = spark.createDataFrame([("q", question)], "item_id string, text string")
    texts = [",".join(["3"] * 300_000), " ".join(["12.5"] * 100_000) + " " + question]
    found = decontamination.contaminated(docs_of(spark, texts), items).collect()
    assert [row.doc_id for row in found] == [1]


def test_a_larger_corpus_gets_more_shingle_counters(spark):
    for rows in (10_000, 100_000):
        texts = spark.range(rows).select("id", F.repeat(F.lit("words "), 1000).alias("text"))
        assert rows * 1000 / near_duplicates._counters(texts) <= 64
