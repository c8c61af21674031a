"""Personal data: fixed patterns, extended by a skip-chain conditional random field.

Four patterns find e-mail addresses, IP addresses, card and phone numbers.
They miss mentions that leave something out, such as a phone number repeated
without its country code. The field labels every token with a digit or ``@``:
neighbouring tokens share a potential, and so do equal distinctive tokens at
any distance. A card or phone number is also linked with later or earlier
mentions of its last seven or more digits, however they are grouped, so that a
number recognised once is recognised throughout its document. Loopy message passing settles the labels of a document together.

What the patterns find is fixed evidence. A token they missed counts as
ordinary text unless its neighbours or its other mentions say otherwise.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.arrow import quoted, slices

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_NOT_DIGIT = re.compile(r"[^0-9]")
_EDGE = re.compile(r"[A-Za-z0-9+(].*[A-Za-z0-9)]|[A-Za-z0-9]", re.DOTALL)
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + sum(_DOUBLED[value] for value in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: (kind's index, start, exclusive end), by kind and start."""
    found: list[Span] = []
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while start > end and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if domain and start < at:
            found.append((0, start, end := domain.end()))
        at = max(at + 1, end)
    found += [(1, *match.span()) for match in _IP.finditer(text)
              if all(len(part := group.lstrip("0")) <= 3 and int(part or 0) <= 255 for group in match.groups())]
    for kind, pattern, least, most in ((2, _CARD, 16, 19), (3, _PHONE, 8, 15)):
        for match in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", match[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((kind, *match.span()))
    return found


@dataclass(frozen=True)
class _Tokens:
    """The tokens of a text that can be personal data, with the label the patterns gave each (0: none)."""

    spans: list[tuple[int, int]]
    shapes: list[str]
    keys: list[str]
    labels: np.ndarray
    follows: np.ndarray
    #: Pairs of a token inside a recognised number and one inside another mention of it.
    mentions: list[tuple[int, int]]


def _mentions(numbers: list[str], labels: np.ndarray, follows: np.ndarray,
              known: dict[str, int]) -> list[tuple[int, int]]:
    """Tokens whose digits, with those of their neighbours, end a known number or end with it.

    ``numbers`` has the digits of each token and ``known`` a token of each
    recognised number. Zeros before a number only replace its country code.
    """
    endings = {digits[at:]: token for digits, token in known.items() for at in range(len(digits) - 6)}
    pairs = {}
    for last in np.flatnonzero(labels == 0).tolist() if endings else ():
        own = numbers[last]
        if own[-7:] in endings:
            longer = next((known[own[at:]] for at in range(len(own) - 6) if own[at:] in known), None)
            if longer is not None:
                pairs[last] = longer
        digits, first = "", last
        while first >= 0 and numbers[first] and labels[first] == 0 and (first == last or follows[first]):
            digits = numbers[first] + digits
            token = endings.get(digits, endings.get(digits.lstrip("0")))
            if token is not None:
                pairs.update((at, token) for at in range(first, last + 1))
            elif len(digits) >= 7:
                break
            first -= 1
    return [(token, at) for at, token in pairs.items()]


def _tokens(text: str, found: list[Span]) -> _Tokens:
    spans, shapes, keys, numbers, known = [], [], [], [], {}
    for match in _TOKEN.finditer(text):
        inner = _EDGE.search(match[0])
        if inner:
            spans.append((match.start() + inner.start(), match.start() + inner.end()))
            word = inner[0].lower()
            digits = _NOT_DIGIT.sub("", word)
            checked = "=" if 16 <= len(digits) <= 19 and _luhn(digits) else ""
            shape = checked + re.sub("[^\\W0-9_]+", "a", re.sub("[0-9]", "9", word))
            shapes.append(shape if len(shape) <= 40 else blake2b(shape.encode(), digest_size=16).hexdigest())
            keys.append(word if "@" in word else digits if len(digits) >= 7 else "")
            numbers.append("" if "@" in word else digits)
    starts = np.array([start for start, _ in spans], np.int64)
    ends = np.array([end for _, end in spans], np.int64)
    labels = np.zeros(len(spans), np.int64)
    for kind, start, end in found:
        first, stop = np.searchsorted(ends, start, "right"), np.searchsorted(starts, end, "left")
        labels[first:stop] = kind + 1
        if KINDS[kind] in ("card", "phone") and first < stop:
            known[_NOT_DIGIT.sub("", text[start:end])] = int(first)
    follows = np.array([text[a:b].isspace() for a, b in zip(ends[:-1], starts[1:], strict=True)], bool)
    return _Tokens(spans, shapes, keys, labels, follows, _mentions(numbers, labels, follows, known))


@dataclass(frozen=True)
class EntityField:
    """Potentials of the field, as logarithms: of a shape's labels, and of neighbouring labels."""

    shapes: dict[str, np.ndarray]
    neighbours: np.ndarray
    missed: float = 6.0
    repeated: float = 8.0

    def label(self, tokens: _Tokens, rounds: int = 20) -> np.ndarray:
        """The most probable label of each token after loopy message passing."""
        count, labels = len(tokens.spans), len(KINDS) + 1
        unseen = np.zeros(labels)
        own = np.array([self.shapes.get(shape, unseen) for shape in tokens.shapes])
        own[:, 1:] -= self.missed
        # The patterns miss these mentions in every text, so neither their shape nor being missed says anything.
        own[[at for _, at in tokens.mentions]] = 0.0
        fixed = tokens.labels > 0
        own[fixed] = -50.0
        own[fixed, tokens.labels[fixed]] = 0.0
        last: dict[str, int] = {}
        repeats = list(tokens.mentions)
        for at, key in enumerate(tokens.keys):
            if key:
                if key in last:
                    repeats.append((last[key], at))
                last[key] = at
        chain = np.flatnonzero(tokens.follows)
        left = np.concatenate([chain, np.array([a for a, _ in repeats], np.int64)])
        right = np.concatenate([chain + 1, np.array([b for _, b in repeats], np.int64)])
        if fixed.all() or not len(left):
            return np.where(fixed, tokens.labels, own.argmax(axis=1))
        source, target = np.concatenate([left, right]), np.concatenate([right, left])
        back = np.roll(np.arange(len(source)), len(left))
        again = self.repeated * np.eye(labels)
        # Which potentials hold for which messages: both matrices forwards, then backwards.
        kinds = [(self.neighbours, len(chain)), (again, len(repeats)), (self.neighbours.T, len(chain)),
                 (again, len(repeats))]
        messages = np.zeros((len(source), labels))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            known = belief[source] - messages[back]
            update, at = np.empty_like(messages), 0
            for potentials, count_of_kind in kinds:
                part = slice(at, at := at + count_of_kind)
                for label in range(labels):
                    update[part, label] = np.logaddexp.reduce(known[part] + potentials[:, label], axis=1)
            update -= update.max(axis=1, keepdims=True)
            change, messages = np.abs(update - messages).max(), (update + messages) / 2
            if change < 1e-2:
                break
        belief = own.copy()
        np.add.at(belief, target, messages)
        return np.where(fixed, tokens.labels, belief.argmax(axis=1)) if count else tokens.labels


def added_spans(text: str, found: list[Span], field: EntityField) -> list[Span]:
    """What the field finds beyond the patterns; neighbouring tokens of a kind make one span."""
    tokens = _tokens(text, found)
    if not (tokens.labels == 0).any():
        return []
    labels = field.label(tokens)
    added: list[Span] = []
    for at in np.flatnonzero((labels > 0) & (tokens.labels == 0)):
        start, end = tokens.spans[at]
        kind = int(labels[at]) - 1
        if added and at and tokens.follows[at - 1] and added[-1][0] == kind and added[-1][2] == tokens.spans[at - 1][1]:
            start = added.pop()[1]
        added.append((kind, start, end))
    return added


def train(docs: DataFrame, *, text_col: str = "text", examples: int = 1000) -> EntityField:
    """Estimate the potentials from what the patterns find in at most ``examples`` different texts, picked by a hash."""
    texts = (docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
             .withColumn("key", F.xxhash64("text")))
    # Only the picked texts leave their tasks, however many tasks there are.
    picked = texts.select("key").distinct().orderBy("key").limit(examples)
    sample = texts.join(F.broadcast(picked), "key").dropDuplicates(["key"]).orderBy("key")
    shapes: dict[str, Counter] = {}
    size = len(KINDS) + 1
    pairs, totals = np.ones((size, size)), np.ones(size)
    for row in sample.collect():
        tokens = _tokens(row.text, pattern_spans(row.text))
        for shape, label in zip(tokens.shapes, tokens.labels.tolist(), strict=True):
            shapes.setdefault(shape, Counter())[label] += 1
            totals[label] += 1
        near = np.flatnonzero(tokens.follows)
        np.add.at(pairs, (tokens.labels[near], tokens.labels[near + 1]), 1)
    potentials = {}
    for shape, counts in shapes.items():
        share = np.array([counts[label] + 0.1 for label in range(size)])
        potentials[shape] = np.clip(np.log(share / share[0]), -4, 4)
    expected = pairs.sum(axis=1, keepdims=True) * pairs.sum(axis=0, keepdims=True) / pairs.sum()
    return EntityField(potentials, np.clip(np.log(pairs / expected), -3, 3))


def personal_data(docs: DataFrame, field: EntityField, *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Personal data in every text: ``<id_col>, spans``.

    ``spans`` is an array of ``kind, start, end, by_pattern``, ordered by kind
    (email, ip, card, phone) and start, in characters with an exclusive end.
    A null or empty text has none. Every row is searched by itself and whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                    ("by_pattern", pa.bool_())]))

    def spans(text: str | None) -> list[dict]:
        if not text or not _SIGN.search(text):
            return []
        found = pattern_spans(text)
        every = [(*span, True) for span in found] + [(*span, False) for span in added_spans(text, found, shared.value)]
        return [{"kind": KINDS[kind], "start": start, "end": end, "by_pattern": by_pattern}
                for kind, start, end, by_pattern in sorted(every)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            found = [spans(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, span_type)], [id_col, "spans"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"{quoted(id_col)} {source.schema['id'].dataType.simpleString()}, "
                                  "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")


def masked(text: str, spans: list[dict]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans are replaced as one."""
    parts, end = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= end:
            parts += [text[end : span["start"]], f"[{span['kind']}]"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


def redact(docs: DataFrame, field: EntityField, *, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text_col`` masked; a null text stays null."""
    names = docs.columns
    # The rest of each row travels beside its text as one value.
    rows = docs.select(F.struct(*(F.col(quoted(name)) for name in names)).alias("row"), F.col(text_col).alias("text"))
    found = personal_data(rows, field, id_col="row")
    mask = F.udf(lambda text, spans: masked(text, spans), "string", useArrow=True)
    text = F.col(f"row.{quoted(text_col)}")
    clean = F.when(F.size("spans") > 0, mask(text, "spans")).otherwise(text)
    return found.select(*((clean if name == text_col else F.col(f"row.{quoted(name)}")).alias(name) for name in names))
