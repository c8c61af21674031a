"""The named queries on a small folder of tables, compared row by row with plain versions of what they return."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import struct
from collections import Counter

import pytest
import tiktoken

from agora.llm import bpe, queries

WORD = re.compile("[^\x20\x09-\x0d]+")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def passage(seed: int, count: int) -> str:
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(3000)}" for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    shared, long = passage(1, 150), passage(2, 400)
    near = long.split(" ")
    near[200] = "Other"
    # All personal data is made up; the card number is a well-known test number.
    personal = ("write to a.b@c-d.example or x@y.z.example., from 10.0.255.1 or 300.1.1.1; 4111 1111 1111 1111, "
                "4111-1111-1111-1112 and +1 (222) 555-0199, +49 30 1234567. é +1 2")
    rows = [None, "", "  \n\t", "one", "One two THREE", "one TWO three", "Ünï \U0001f600 words here", personal, long, long,
            " ".join(near), long.upper(), "before " + shared + " after", shared, passage(3, 60) + " # * | " + shared[:500],
            "ab" * 500, "same line here\n" * 30 + passage(4, 40), passage(5, 49), passage(6, 50), "| " * 80]
    return dict(enumerate(rows, 10))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(key, text, "en", "web", None) for key, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string").write.parquet(
        f"{path}/documents.parquet")
    pages = [(key, f"https://made-up.example/{key % 7}", text) for key, text in texts.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def rows_of(found, *columns) -> dict[int, tuple]:
    rows = found.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[name] for name in columns) for row in rows}


def luhn(digits: str) -> bool:
    doubled = (int(digit) * (1 + at % 2) for at, digit in enumerate(reversed(digits)))
    return sum(value - 9 if value > 9 else value for value in doubled) % 10 == 0


def personal_data(text: str) -> tuple:
    def digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 16 <= len(digits(found)) <= 19 and luhn(digits(found))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 8 <= len(digits(found)) <= 15),
    }
    spans = {kind: [f"{kind}:{match.start()}:{match.end()}" for match in re.finditer(pattern, text) if holds(match[0])]
             for kind, (pattern, holds) in kinds.items()}
    return *map(len, spans.values()), sha256(",".join(span for found in spans.values() for span in found))


def test_personal_data(spark, folder, texts):
    expected = {key: personal_data(text or "") for key, text in texts.items()}
    assert max(sum(row[:4]) for row in expected.values()) >= 5
    assert rows_of(queries.personal_data_spans(spark, folder), "n_email", "n_ip", "n_card", "n_phone",
                   "base_sha256") == expected


def test_archives(spark, folder, texts):
    last = {text or "": key for key, text in texts.items()}
    expected = {}
    for key, text in texts.items():
        data, first = (text or "").encode(), last[text or ""]
        expected[key] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "response" if first == key else "revisit", None if first == key else first)
    assert rows_of(queries.page_archives(spark, folder), "payload_bytes", "payload_digest", "record_type",
                   "refers_to") == expected


def test_token_round_trip(spark, folder, texts):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    direct = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.load_ranks(queries.ranks_file()),
                               special_tokens={})
    expected = {}
    for key, text in texts.items():
        ids = direct.encode_ordinary(text or "")
        expected[key] = len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text or "")
    assert rows_of(queries.token_round_trip(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_repeated_passages(spark, folder, texts):
    data = {key: (text or "").encode() for key, text in texts.items()}
    seen = Counter(one[at : at + 400] for one in data.values() for at in range(len(one) - 399))
    expected = {}
    for key, one in data.items():
        gone = bytearray(len(one))
        for at in range(len(one) - 399):
            if seen[one[at : at + 400]] > 1:
                gone[at : at + 400] = b"\1" * 400
        expected[key] = (len(one), sum(gone), len(re.findall(b"\1+", gone)),
                         sha256(bytes(byte for byte, cut in zip(one, gone, strict=True) if not cut)))
    assert sum(row[1] > 0 for row in expected.values()) >= 5
    assert rows_of(queries.repeated_passages(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_near_duplicate_groups(spark, folder, texts):
    sets = {}
    for key, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
        sets[key] = {tuple(words[at : at + 4]) for at in range(max(1, len(words) - 3))} if words else set()
    group = {key: key for key in sets}
    for one in sets:
        for two in sets:
            if 100 * len(sets[one] & sets[two]) >= 85 * len(sets[one] | sets[two]) > 0:
                old, new = max(group[one], group[two]), min(group[one], group[two])
                group = {key: new if value == old else value for key, value in group.items()}
    assert len(set(group.values())) < len(group) - 3
    assert rows_of(queries.near_duplicate_groups(spark, folder), "n_shingles", "component_id") == {
        key: (len(sets[key]), group[key]) for key in sets}


def test_document_quality(spark, folder, texts):
    expected = {}
    for key, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {at + step for at, window in enumerate(windows) if often[window] > 1 for step in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected[key] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                         len(lines) - len(set(lines)), len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    found = queries.document_quality(spark, folder)
    assert rows_of(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert found.where("base_failed AND kept").isEmpty()
