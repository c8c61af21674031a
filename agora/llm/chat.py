"""Conversations as training text, with a loss flag on every segment.

A template declares how each role's turns are marked, which of them are
trained on, and which role may follow which. Formatting walks the turns of a
conversation through that state machine and emits text segments; the flags
say which segments count for the loss. The template's own control strings are
broken up inside the turns' texts, so nobody can forge a turn, and reading
the segments back restores the texts exactly.

Turns are sorted, not collected: a conversation of any length streams through
its task turn by turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.arrow import arrow_schema, quoted

START = ""


@dataclass(frozen=True)
class Turn:
    """The control strings around a role's text, and whether the text counts for the loss."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks and order of turns. Control strings start with ``[`` or ``<``, which occur nowhere else in them."""

    turns: Mapping[str, Turn] = field(default_factory=lambda: {
        "system": Turn("[SYSTEM]", "[/SYSTEM]"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    })
    #: Roles that may follow a role, or the start of a conversation.
    order: Mapping[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })
    #: A turn of any other role names it between the first two of these and ends with the third.
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    @cached_property
    def _control(self) -> re.Pattern:
        marks = {mark for turn in self.turns.values() for mark in (turn.opening, turn.closing)} | set(self.other)
        return re.compile("|".join(map(re.escape, sorted(marks))))

    @cached_property
    def _breaks(self) -> re.Pattern:
        return re.compile(rf"(?={self._control.pattern})(.)", re.DOTALL)

    def escape(self, text: str) -> str:
        r"""Double every backslash and put a single one inside every control string."""
        return self._breaks.sub(r"\1\\", text.replace("\\", "\\\\"))

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def format_turn(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's opening, text and closing with their loss flags."""
        turn = self.turns.get(role)
        if turn is None:
            name, text_mark, closing = self.other
            turn = Turn(name + self.escape(role) + text_mark, closing)
        return [(turn.opening, False), (self.escape(text), turn.loss), (turn.closing, False)]

    def read_turn(self, turn: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        marks = list(self._control.finditer(turn))
        opening, closing = marks[0][0], marks[-1]
        if opening == self.other[0]:
            return (self.unescape(turn[marks[0].end() : marks[1].start()]),
                    self.unescape(turn[marks[1].end() : closing.start()]))
        role = next(role for role, marked in self.turns.items() if marked.opening == opening)
        return role, self.unescape(turn[marks[0].end() : closing.start()])

    def closes(self, segment: str) -> bool:
        """Whether a segment is the mark that ends a turn."""
        return segment == self.other[2] or any(segment == turn.closing for turn in self.turns.values())


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None, *, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Segments of every conversation: ``<id_col>, position, text, loss, in_order``.

    ``position`` numbers a conversation's segments from 0; joined in that
    order their texts are its training text. ``in_order`` is false for the
    segments of a turn whose role may not follow the one before. Turns with
    the same number are ordered by role and text, and repeated rows are turns
    of their own. Null roles and texts count as empty, null turn numbers come
    first. No turn is left out.
    """
    template = template or ChatTemplate()
    source = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                          F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    out_type = (f"{quoted(id_col)} {source.schema['id'].dataType.simpleString()}, position long, text string, "
                "loss boolean, in_order boolean")
    schema = arrow_schema(out_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, position = object(), START, 0
        for batch in batches:
            rows = []
            for conversation, role, text in zip(*(batch.column(name).to_pylist() for name in ("id", "role", "text")),
                                                strict=True):
                if conversation != current:
                    current, state, position = conversation, START, 0
                in_order = role in template.order.get(state, ())
                for segment, loss in template.format_turn(role, text):
                    rows.append((conversation, position, segment, loss, in_order))
                    position += 1
                state = role
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind.type) for values, kind in zip(zip(*rows, strict=True), schema, strict=True)]
                if rows else [pa.array([], kind.type) for kind in schema], schema=schema)

    ordered = source.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    return ordered.mapInArrow(run, out_type)


def conversation_digests(segments: DataFrame, template: ChatTemplate | None = None, *,
                         id_col: str = "conv_id") -> DataFrame:
    """Read formatted conversations back and summarise each.

    Takes the segments of :func:`format_conversations` and returns ``<id_col>,
    n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars,
    in_order``. The first digest is over role, line break, text and line break
    of every turn, the second over all text under the loss flag, both as
    restored from the formatted text.
    """
    template = template or ChatTemplate()
    source = segments.select(F.col(id_col).alias("id"), "position", "text", "loss", "in_order")
    out_type = (f"{quoted(id_col)} {source.schema['id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
                "loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean")
    schema = arrow_schema(out_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, text, loss, in_order in zip(
                    *(batch.column(name).to_pylist() for name in ("id", "text", "loss", "in_order")), strict=True):
                if digest is None or conversation != current:
                    if digest is not None:
                        done.append({id_col: current} | digest.summary())
                    current, digest = conversation, _Digest(template)
                digest.add(text, loss, in_order)
            yield pa.RecordBatch.from_pylist(done, schema)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([{id_col: current} | digest.summary()], schema)

    return source.repartition("id").sortWithinPartitions("id", "position").mapInArrow(run, out_type)


class _Digest:
    """Running counts and digests of one conversation."""

    def __init__(self, template: ChatTemplate) -> None:
        self._template, self._open = template, []
        self._turns, self._loss = hashlib.sha256(), hashlib.sha256()
        self._count = self._loss_chars = self._chars = 0
        self._in_order = True

    def add(self, text: str, loss: bool, in_order: bool) -> None:
        self._chars += len(text)
        self._in_order &= in_order
        self._open.append(text)
        if loss:
            plain = self._template.unescape(text)
            self._loss_chars += len(plain)
            self._loss.update(plain.encode())
        if self._template.closes(text):
            role, said = self._template.read_turn("".join(self._open))
            self._turns.update(f"{role}\n{said}\n".encode())
            self._count, self._open = self._count + 1, []

    def summary(self) -> dict:
        return {"n_turns": self._count, "turns_sha256": self._turns.hexdigest(), "loss_chars": self._loss_chars,
                "loss_sha256": self._loss.hexdigest(), "formatted_chars": self._chars, "in_order": self._in_order}
