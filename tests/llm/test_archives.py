"""Web archives: addresses in order over all shards, the same files on every run, and pages that share an id."""

from __future__ import annotations

import random

from agora.llm import warc

PAGES = "page_id long, url string, html string, digest string, shard string"


def made_up_pages(spark, count):
    chosen = random.Random(7)
    rows = [(n, f"https://{chosen.choice('abc')}.example/{chosen.randrange(count)}", "x" * chosen.randrange(200), "-", "-")
            for n in range(count)]
    rows += [(count, None, "no address", "-", "-"), (count + 1, "", None, "-", "-"), (count + 2, "zz", "y" * 5000, "-", "-")]
    return rows, spark.createDataFrame(rows, PAGES)


def test_addresses_ascend_over_shards_that_repeat(spark, tmp_path):
    rows, pages = made_up_pages(spark, 300)
    files = []
    for run, parts in (("one", 1), ("two", 7)):
        manifest = warc.write_archives(pages.repartition(parts), f"file://{tmp_path}/{run}", shard_bytes=3000, roll_bytes=2000)
        files.append(sorted((row.file, row.shard, row.sha256) for row in manifest.collect()))
    assert files[0] == files[1] and len({shard for _, shard, _ in files[0]}) > 5
    # Read file by file, in the order of their names.
    found = []
    for name, _, _ in files[0]:
        with warc.gzip.open(tmp_path / "one" / name) as stream:
            found += [(record["url"], record["page_id"]) for record in warc._records(stream)]
    assert found == sorted((url or "", page) for page, url, *_ in rows)


def test_pages_that_share_id_and_address_keep_their_own_texts(spark, tmp_path):
    rows = [(1, "u", "first", "-", "-"), (1, "u", "second", "-", "-"), (1, "u", "second", "-", "-"), (2, "v", "first", "-", "-")]
    folder = f"file://{tmp_path}/shared"
    warc.write_archives(spark.createDataFrame(rows, PAGES), folder)
    found = sorted((row.page_id, row.record_type, row.refers_to or 0, bytes(row.payload or b"").decode())
                   for row in warc.read_archives(spark, folder).collect())
    assert found == [(1, "response", 0, "second"), (1, "response", 0, "second"), (1, "revisit", 2, ""),
                     (2, "response", 0, "first")]


def test_no_pages_make_no_files(spark, tmp_path):
    folder = f"file://{tmp_path}/empty"
    assert warc.write_archives(spark.createDataFrame([], PAGES), folder).count() == 0
    assert warc.read_archives(spark, folder).count() == 0
