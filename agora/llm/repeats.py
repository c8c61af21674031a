"""Remove long passages that a corpus repeats, wherever they start.

A byte goes when a string of ``length`` bytes that covers it also starts
somewhere else. Comparing all starts would mean sorting as many suffixes as
there are bytes, so suffixes are sampled by content: of all short strings in a
window of ``length`` bytes, the one with the smallest hash is its anchor. Equal
windows have equal anchors at equal places, so windows whose anchor occurs
once in the corpus are settled at once.

The anchors' suffixes are kept as a family of sorted arrays. The suffixes of a
new batch are merged with every existing array to find those that repeat, then
form an array of their own; two arrays of equal rank merge into one of the next.
So a batch costs a few merges, not a rebuild.

What remains are windows around repeated anchors. They are compared in blocks
of falling size: a block that repeats as a whole is removed, one whose common
core occurs once is dropped, and the rest is cut finer, down to single windows.
Every comparison is a grouped count and a join on one hash; a passage that a
third of all documents share is counted before it is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.arrow import arrow_schema, slices
from agora.llm.hashing import RangeHash
from agora.llm.storage import saved

LENGTH, ANCHOR, BLOCKS = 400, 64, (16, 1)
_POSITION_BITS = np.uint64(24)
#: A text is searched in pieces of so many windows, which bounds a task's memory.
_PIECE = 1 << 22
_RUN = "id long, anchor long, first long, last long, core long, whole long"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in each range of ``width`` neighbours."""
    count, size, least = len(values) - width + 1, 1, values
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    return np.minimum(least[:count], least[width - size : width - size + count])


def _runs(data: np.ndarray, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: its place, first and last window, hash of the anchor and of the whole run."""
    for start in range(0, len(data) - length + 1, _PIECE):
        piece = data[start : start + _PIECE + length - 1]
        hashes = RangeHash(piece)
        strings = hashes.windows(anchor)
        mask = np.uint64((1 << int(_POSITION_BITS)) - 1)
        ranked = (strings & ~mask) | np.arange(len(strings), dtype=np.uint64)
        place = (_smallest(ranked, length - anchor + 1) & mask).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        last = np.concatenate((first[1:], [len(place)])) - 1
        yield (place[first] + start, first + start, last + start, strings[place[first]].view(np.int64),
               hashes.ranges(first, last + length).view(np.int64))


def _blocks(data: np.ndarray, runs: list[dict], length: int, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut runs into blocks of at most ``size`` windows, aligned to the anchor, with the hash of core and whole."""
    hashes = RangeHash(data)
    for run in runs:
        anchor = run["anchor"]
        number = np.arange((anchor - run["last"]) // size, (anchor - run["first"]) // size + 1)
        last, first = anchor - number * size, anchor - number * size - size + 1
        core = hashes.ranges(last, first + length)
        first, last = np.maximum(first, run["first"]), np.minimum(last, run["last"])
        yield (np.full(len(number), anchor), first, last, core.view(np.int64),
               hashes.ranges(first, last + length).view(np.int64))


def _to_batches(parts: Iterator[tuple[int, tuple[np.ndarray, ...]]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for document, columns in parts:
        rows.append((np.full(len(columns[0]), document), *columns))
        size += len(columns[0])
        if size >= 100_000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], schema=schema)


class SuffixArrays:
    """A family of arrays of suffix hashes, each with the number of places its suffixes start at.

    ``arrays[r]`` holds 2**r batches, or nothing.
    """

    def __init__(self) -> None:
        self.arrays: list[DataFrame | None] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Add a batch (column ``core``) and return the suffixes that repeat in it or that it shares with earlier ones."""
        batch = saved(suffixes.groupBy("core").agg(F.count("*").alias("places")).sortWithinPartitions("core"),
                      "suffix-array")
        repeated = batch.where("places > 1").select("core")
        for array in self.arrays:
            if array is not None:
                repeated = repeated.union(batch.select("core").join(array, "core", "left_semi"))
        rank = 0
        while rank < len(self.arrays) and self.arrays[rank] is not None:
            merged = batch.union(self.arrays[rank]).groupBy("core").agg(F.sum("places").alias("places"))
            batch, self.arrays[rank] = saved(merged.sortWithinPartitions("core"), "suffix-array"), None
            rank += 1
        self.arrays += [None] * (rank + 1 - len(self.arrays))
        self.arrays[rank] = batch
        return repeated


def _repeating(rows: DataFrame, column: str) -> DataFrame:
    """The values of a column that occur more than once."""
    return rows.groupBy(column).agg(F.count("*").alias("places")).where("places > 1").select(column)


def _settle(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows that repeat as a whole, and those to cut finer.

    A row that does not repeat may still share windows with one that does, so
    one row of each repeated kind stays among those to cut if it can matter.
    """
    place = ["id", "anchor", "first", "last"]
    kinds = rows.groupBy("whole").agg(F.count("*").alias("places"), F.min(F.struct(*place, "core")).alias("one"))
    repeated = saved(kinds.where("places > 1").select("whole", "one"), f"{name}-kinds")
    flags = repeated.select("whole", F.lit(True).alias("repeats"))
    rows = saved(rows.join(flags, "whole", "left").select(
        *place, "core", F.coalesce("repeats", F.lit(False)).alias("repeats")), name)
    single = rows.where(~F.col("repeats"))
    witnesses = repeated.select("one.*").join(single.select("core").distinct(), "core", "left_semi")
    return rows.where("repeats").select(*place), single.select(*place).union(witnesses.select(*place))


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   batches: int = 2) -> DataFrame:
    """The texts that lose repeated passages: ``<id_col>, spans, kept``.

    ``kept`` holds the remaining UTF-8 bytes and ``spans`` the removed runs
    (``start``, exclusive ``end``, in bytes), which are judged on the input.
    A document that is not in the result keeps all of its text. Matches stay within a document but may lie in the same one and may
    overlap. A null text counts as empty; texts shorter than ``length`` stay
    as they are. Ids are whole numbers and differ between rows. ``batches``
    parts of the corpus are indexed one after the other.
    """
    schema = arrow_schema(_RUN)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def sample(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _to_batches(
            ((document, run) for batch in rows
             for document, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True)
             for run in _runs(np.frombuffer(text.as_buffer(), np.uint8), length, ANCHOR)), schema)

    anchors = saved(source.where(F.octet_length("text") >= length).mapInArrow(sample, _RUN), "anchors")
    family = SuffixArrays()
    part = F.pmod(F.xxhash64("id"), F.lit(batches))
    found = [family.add(anchors.where(part == number).select("core")) for number in range(batches)]
    repeated = found[0]
    for more in found[1:]:
        repeated = repeated.union(more)
    covered, pending = _settle(anchors.join(repeated.distinct(), "core"), "anchor-runs")

    def pack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in slices(rows, "text", 16 << 20):
            packed = [packer.compress(text.as_buffer()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], ["id", "packed"])

    marked = covered.union(pending).select("id").distinct()
    texts = saved(source.mapInArrow(pack, "id long, packed binary").join(marked, "id", "left_semi"), "repeat-texts")
    removed = [covered]
    for size in BLOCKS:
        open_runs = pending.groupBy("id").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs"))

        def cut(rows: Iterator[pa.RecordBatch], size: int = size) -> Iterator[pa.RecordBatch]:
            yield from _to_batches(
                ((row["id"], block) for batch in rows for row in batch.to_pylist()
                 for block in _blocks(np.frombuffer(zstandard.decompress(row["packed"]), np.uint8), row["runs"],
                                      length, size)), schema)

        blocks = saved(texts.join(open_runs, "id").mapInArrow(cut, _RUN), f"blocks-of-{size}")
        covered, pending = _settle(blocks.join(_repeating(blocks, "core"), "core"), f"runs-of-{size}")
        removed.append(covered)

    every = removed[0]
    for more in removed[1:]:
        every = every.union(more)
    ranges = every.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    out_type = "id long, spans array<struct<start: long, end: long>>, kept binary"
    out_schema = arrow_schema(out_type)

    def remove(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "packed", 4 << 20):
            done = []
            for row in batch.to_pylist():
                text = zstandard.decompress(row["packed"])
                change = np.zeros(len(text) + 1, np.int32)
                np.add.at(change, [run["first"] for run in row["runs"]], 1)
                np.add.at(change, [run["last"] + length for run in row["runs"]], -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
                done.append({"id": row["id"], "kept": np.frombuffer(text, np.uint8)[~gone].tobytes(), "spans": [
                    {"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]})
            yield pa.RecordBatch.from_pylist(done, out_schema)

    return texts.join(ranges, "id").mapInArrow(remove, out_type).withColumnRenamed("id", id_col)
