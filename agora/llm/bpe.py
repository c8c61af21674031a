"""Byte-level BPE encoding of a corpus, each distinct word encoded once.

Texts repeat their words, so the byte pair merges are run per distinct word
of the whole corpus and not per occurrence:

1. Documents are packed into blocks. Each block splits its texts into
   pre-tokens and keeps two things: its distinct words, dealt into buckets by
   their hash, and for each position of its texts the number of the word.
2. The words are shuffled by bucket. Equal words of all blocks meet there and
   are encoded once. The positions are dealt evenly over the same tasks and
   pass through, so texts are split once and nothing else has to be stored.
3. The ids go back to their block, where the positions put them in order.

Only distinct words and packed positions are shuffled. A word that makes up a
third of the corpus crosses the network once per block, and a task holds one
block or the distinct words of one bucket.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.arrow import arrow_schema, quoted, slices

#: How texts are cut into pre-tokens; merges never cross a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 8 << 20


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(values: np.ndarray) -> bytes:
    """Compressed integers below 2**32: a byte for each, and four more for those from 255 on."""
    large = values[values >= 255].astype("<u4")
    planes = np.ascontiguousarray(large.view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(b"".join([len(values).to_bytes(8, "little"),
                                        np.minimum(values, 255).astype(np.uint8).tobytes(), planes.tobytes()]), 3)


def _unpack(data: bytes) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(data), np.uint8)
    end = 8 + int(data[:8].view("<u8")[0])
    values = data[8:end].astype("<u4")
    values[values == 255] = np.ascontiguousarray(data[end:].reshape(4, -1).T).reshape(-1).view("<u4")
    return values


def _pack_words(words: list[str]) -> tuple[bytes, bytes]:
    """The words in one compressed string, and their lengths."""
    return zstandard.compress("".join(words).encode(), 9), _pack(np.fromiter(map(len, words), np.int64))


def _unpack_words(data: bytes, lengths: bytes) -> list[str]:
    text, ends = zstandard.decompress(data).decode(), np.cumsum(_unpack(lengths), dtype=np.int64).tolist()
    return [text[start:end] for start, end in zip([0, *ends], ends, strict=False)]


def _split(batches: Iterator[pa.RecordBatch], schema: pa.Schema, buckets: int,
           block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Blocks of documents as rows: one with the positions, and one for each bucket of words.

    Buckets of words count from 0. Positions have no bucket and get a negative
    number, which only spreads them.
    """
    words_of = regex.compile(SPLIT_PATTERN).findall
    partition = TaskContext.get().partitionId()
    block = partition << 32
    for batch in slices(batches, "text", block_bytes):
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        texts = [np.fromiter(map(numbers.__getitem__, words_of(text or "")), np.uint32)
                 for text in batch.column("text").to_pylist()]
        sequence, words = np.concatenate(texts), np.array([*numbers, None], object)[:-1]
        frequent = np.argsort(-np.bincount(sequence, minlength=len(words)), kind="stable")
        words = words[frequent]
        bucket = np.fromiter((zlib.crc32(word.encode()) % buckets for word in words), np.int64, len(words))
        shipped = np.argsort(bucket, kind="stable")
        yield pa.RecordBatch.from_pylist([{
            "block": block, "bucket": -1 - (partition + block) % buckets, "data": _pack(_inverse(frequent)[sequence]),
            "places": _pack(bucket),
            "ids": batch.column("id").to_pylist(), "lengths": list(map(len, texts)),
        }], schema)
        cuts = np.flatnonzero(np.diff(bucket[shipped])) + 1
        yield pa.RecordBatch.from_pylist([
            {"block": block, "bucket": int(bucket[group[0]]), "data": data, "places": lengths}
            for group in np.split(shipped, cuts) if len(group)
            for data, lengths in [_pack_words(words[group].tolist())]], schema)
        block += 1


def _inverse(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _encode_words(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Replace each bucket's words by their ids, and leave positions as they are; rows come sorted by bucket."""
    encode = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    known: dict[str, list[int]] = {}
    last = None
    for batch in batches:
        data, places = batch.column("data").to_pylist(), batch.column("places").to_pylist()
        for row, bucket in enumerate(batch.column("bucket").to_pylist()):
            if bucket < 0:
                continue
            if bucket != last:
                known, last = {}, bucket
            words = _unpack_words(data[row], places[row])
            for word in words:
                if word not in known:
                    known[word] = encode(word)
            ids = [known[word] for word in words]
            data[row] = _pack(np.fromiter(chain.from_iterable(ids), np.int64))
            places[row] = _pack(np.fromiter(map(len, ids), np.int64))
        yield (batch.set_column(2, "data", pa.array(data, pa.binary()))
               .set_column(3, "places", pa.array(places, pa.binary())))


def _assemble(block: pa.Table, schema: pa.Schema) -> pa.Table:
    """Put the ids of a block's words at the positions of its documents."""
    rows = sorted(block.to_pylist(), key=lambda row: row["bucket"])
    positions, words = rows[0], rows[1:]
    counts = np.concatenate([_unpack(row["places"]) for row in words] or [np.empty(0, np.int64)]).astype(np.int64)
    ids = np.concatenate([_unpack(row["data"]) for row in words] or [np.empty(0, np.uint32)])
    starts = np.cumsum(counts) - counts
    places = _inverse(np.argsort(_unpack(positions["places"]), kind="stable"))
    sequence, documents, at = _unpack(positions["data"]), [], 0
    for length in positions["lengths"]:
        word = places[sequence[at : at + length]]
        size, at = counts[word], at + length
        ends = np.cumsum(size)
        total = int(ends[-1]) if length else 0
        documents.append(ids[np.repeat(starts[word] - ends + size, size) + np.arange(total)].astype("<u4").tobytes())
    return pa.Table.from_arrays(
        [pa.array(positions["ids"], schema.field(0).type), pa.array(documents, pa.binary())], schema=schema)


def encode(docs: DataFrame, ranks_path: str, *, id_col: str = "doc_id", text_col: str = "text",
           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Token ids of every text: ``<id_col>, ids`` with ids as little-endian unsigned 32-bit integers.

    The ids equal those of the rank file's tokenizer without special tokens.
    A null text counts as empty and gets no ids. Rows are encoded one by one,
    so repeated ids stay repeated; other columns are ignored. ``ranks_path``
    is read on the driver only. ``block_bytes`` bounds the text of a block,
    except that one longer document makes a block of its own. Blocks are made
    from rows in the order read, so ``docs`` should come from files or a
    checkpoint: a task repeated after a lost executor then makes the same ones.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType
    ranks = spark.sparkContext.broadcast(load_ranks(ranks_path))
    # As many buckets as input partitions, so that a bucket's words stay few as the corpus grows.
    buckets = max(64, source.rdd.getNumPartitions())
    block_type = (f"block long, bucket int, data binary, places binary, ids array<{id_type.simpleString()}>, "
                  "lengths array<int>")
    out_type = f"{quoted(id_col)} {id_type.simpleString()}, ids binary"
    block_schema, out_schema = arrow_schema(block_type), arrow_schema(out_type)
    blocks = source.mapInArrow(lambda rows: _split(rows, block_schema, buckets, block_bytes), block_type)
    return (blocks.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda rows: _encode_words(rows, ranks.value), block_type)
            .groupBy("block").applyInArrow(lambda block: _assemble(block, out_schema), out_type))


def decode(encoded: DataFrame, ranks_path: str, *, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes behind token ids: ``<id_col>, bytes``; null ids give empty bytes.

    Joins every id with the table of token bytes, which the rank file bounds
    in size and every task holds.
    """
    spark = encoded.sparkSession
    table = spark.sparkContext.broadcast({rank: token for token, rank in load_ranks(ranks_path).items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = table.value.__getitem__
        for batch in slices(batches, ids_col, BLOCK_BYTES):
            texts = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist()))
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], [id_col, "bytes"])

    source = encoded.select(F.col(id_col), F.col(ids_col))
    id_type = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"{quoted(id_col)} {id_type}, bytes binary")
