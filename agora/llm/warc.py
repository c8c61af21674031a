"""Web archives (WARC 1.1): a sharded writer that repeats byte for byte, and a reader.

Records are sorted by address and page, and the order is cut into shards of equal
payload. Where a shard starts depends on the pages alone, so each shard gets the
same records on every run whatever the cluster's shape, and addresses ascend
within a shard and from one to the next.
A page whose payload another page already carries becomes a ``revisit``
record without payload. Within a shard files roll over at a compressed size.

Files are written under temporary names and renamed when complete. The
manifest, written last, lists the files of the run; readers go by it, so
leftovers of failed or repeated task attempts are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.arrow import arrow_schema
from agora.llm.storage import saved

_NAMES = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
_MANIFEST = "file string, shard int, records long, compressed_bytes long, sha256 string"
_RECORD = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's address; ``file:/x`` is read as ``file:///x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMES, f'page:{page_id}')}>"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit without payload if the page refers to another."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        f"WARC-Block-Digest: sha1:{_digest(block)}",
        f"X-Page-ID: {page_id}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                        f"WARC-Refers-To: {_record_id(refers_to)}", f"X-Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Roll:
    """One archive file under its temporary name."""

    def __init__(self, folder: str, shard: int, number: int) -> None:
        self._files, path = _open_folder(folder)
        self.name, self.shard = f"pages-{shard:05d}-{number:05d}.warc.gz", shard
        self._final, self._temporary = f"{path}/{self.name}", f"{path}/_writing-{uuid.uuid4().hex}"
        self._stream, self._sum = self._files.open_output_stream(self._temporary, compression=None), hashlib.sha256()
        self.records = self.size = 0

    def add(self, record: bytes, level: int) -> None:
        packer = zlib.compressobj(level, zlib.DEFLATED, 31)
        data = packer.compress(record) + packer.flush()
        self._stream.write(data)
        self._sum.update(data)
        self.records, self.size = self.records + 1, self.size + len(data)

    def close(self) -> dict:
        self._stream.close()
        self._files.move(self._temporary, self._final)
        return {"file": self.name, "shard": self.shard, "records": self.records, "compressed_bytes": self.size,
                "sha256": self._sum.hexdigest()}


def _shard_starts(facts: DataFrame, shard_bytes: int) -> list[tuple[str, int]]:
    """The first address and page of every shard, in order; ``facts`` has ``url, page_id, size``.

    A shard starts with the page in which the running total of payload passes
    a multiple of ``shard_bytes``. Totals run within ranges of pages, to which
    the sum of all ranges before is added: one number for each range and one
    row for each shard reach the driver.
    """
    pages = facts.groupBy("url", "page_id").agg(F.sum("size").alias("size"))
    ranges = saved(pages.repartitionByRange("url", "page_id").select("*", F.spark_partition_id().alias("range")),
                   "page-ranges")
    offsets, total = [], 0
    for row in ranges.groupBy("range").agg(F.sum("size").alias("size")).orderBy("range").collect():
        offsets.append((row["range"], total))
        total += row["size"]
    before = F.broadcast(facts.sparkSession.createDataFrame(offsets, "range int, before long"))
    earlier = Window.partitionBy("range").orderBy("url", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    position = F.col("before") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    starts = (ranges.join(before, "range").select("url", "page_id", F.floor(position / shard_bytes).alias("shard"))
              .groupBy("shard").agg(F.min(F.struct("url", "page_id")).alias("first")).orderBy("shard"))
    return [tuple(row.first) for row in starts.collect()]


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", roll_bytes: int = 1 << 30, shard_bytes: int = 256 << 20,
                   least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", level: int = 6) -> DataFrame:
    """Write one record for every page to a new ``folder`` and return the manifest.

    The folder must be on storage that all executors and PyArrow reach.
    Payloads are the pages' UTF-8 bytes, null as empty. Of pages with equal
    payloads of at least ``least_revisit_bytes`` bytes the one with the
    largest id is the response that the others revisit. ``shard_bytes``
    of payload make a shard, ``roll_bytes`` of compressed data a file. Ids
    are whole numbers and never null; rows that repeat an id, url and text
    repeat the record. A null url counts as empty.
    """
    spark = pages.sparkSession
    html = F.coalesce(html_col, F.lit("")).cast("binary")
    source = pages.select(F.col(id_col).cast("long").alias("page_id"), F.coalesce(url_col, F.lit("")).alias("url"),
                          F.sha1(html).alias("digest"), html.alias("html"))
    facts = source.select("page_id", "url", "digest", F.octet_length("html").alias("size"))
    first = facts.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("first"))
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    decisions = facts.join(first, "digest", "left").select(
        "page_id", "url", "digest", refers.alias("refers_to")).distinct()
    starts = _shard_starts(facts, shard_bytes)
    shard = F.udf(lambda url, page: max(0, bisect_right(starts, (url, page)) - 1), "int", useArrow=True)
    # Decisions travel with the pages through one shuffle and come first within a page.
    rows = decisions.unionByName(source, allowMissingColumns=True).withColumn("shard", shard("url", "page_id"))
    ordered = rows.repartitionById(max(1, len(starts)), "shard").sortWithinPartitions(
        "shard", "url", "page_id", "digest", F.col("html").isNotNull())
    schema = arrow_schema(_MANIFEST)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll, number, refers_to, done = None, 0, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["html"] is None:
                    refers_to = row["refers_to"]
                    continue
                if roll and (roll.shard != row["shard"] or roll.size >= roll_bytes):
                    number = number + 1 if roll.shard == row["shard"] else 0
                    done.append(roll.close())
                    roll = None
                roll = roll or _Roll(folder, row["shard"], number)
                roll.add(_record(row["page_id"], row["url"], row["html"], refers_to, date), level)
        if roll:
            done.append(roll.close())
        yield pa.RecordBatch.from_pylist(done, schema)

    files, path = _open_folder(folder)
    files.create_dir(path)
    ordered.mapInArrow(run, _MANIFEST).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a finished run: ``file, shard, records, compressed_bytes, sha256``."""
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def _records(stream: gzip.GzipFile) -> Iterator[dict]:
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        stream.read(4)
        if f"sha1:{_digest(block)}" != headers["warc-block-digest"]:
            raise ValueError(f"record {headers['warc-record-id']} is damaged")
        http, _, payload = block.partition(b"\r\n\r\n")
        response = headers["warc-type"] == "response"
        refers_to = headers.get("x-refers-to-page-id")
        yield {
            "page_id": int(headers["x-page-id"]), "url": headers["warc-target-uri"],
            "record_type": headers["warc-type"],
            "payload_bytes": len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": _digest(payload) if response else headers["warc-payload-digest"].removeprefix("sha1:"),
            "refers_to": None if refers_to is None else int(refers_to), "payload": payload if response else None,
        }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a finished run, one row each; revisits have no payload.

    Columns: ``page_id, url, record_type, payload_bytes, payload_digest,
    refers_to, payload``. Every block is checked against its digest.
    """
    schema = arrow_schema(_RECORD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open_folder(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for record in _records(stream):
                        rows.append(record)
                        size += record["payload_bytes"]
                        if size >= 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = read_manifest(spark, folder)
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(run, _RECORD)
