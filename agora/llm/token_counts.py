"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are sums, so a change is a sum too: new counts are added, those of
deleted documents subtracted, and a revised count is both. Each batch of
changes is summed per key and stored as one small table; the totals are the
sum of all batches. No batch reads what earlier ones wrote, and a batch that
is applied again, after a failure or by mistake, changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.arrow import slices
from agora.llm.bpe import SPLIT_PATTERN, load_ranks

KEYS = ("source", "lang", "tokenizer")
_DELTA = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, str], *, text_col: str = "text", source_col: str = "source",
                 lang_col: str = "lang") -> DataFrame:
    """Tokens of every text under each tokenizer: ``source, lang, tokenizer, tokens``.

    ``tokenizers`` maps a version's name to its rank file, which only the
    driver reads. A null text has no tokens; special tokens are not used.
    """
    versions = docs.sparkSession.sparkContext.broadcast({name: load_ranks(path) for name, path in tokenizers.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = {name: tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
                    for name, ranks in versions.value.items()}
        for batch in slices(batches, "text", 4 << 20):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for name, encoder in encoders.items():
                counts = [len(encoder.encode_ordinary(text)) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("source"), batch.column("lang"), pa.array([name] * len(texts), pa.string()),
                     pa.array(counts, pa.int64())], [*KEYS, "tokens"])

    source = docs.select(F.col(source_col).alias("source"), F.col(lang_col).alias("lang"),
                         F.col(text_col).alias("text"))
    return source.mapInArrow(run, "source string, lang string, tokenizer string, tokens long")


def apply_batch(spark: SparkSession, folder: str, batch: str, *, added: DataFrame | None = None,
                removed: DataFrame | None = None) -> bool:
    """Commit one batch of changes to the totals in ``folder``; false if ``batch`` is in them already.

    ``added`` and ``removed`` have a row for each document and tokenizer:
    ``source, lang, tokenizer, tokens``. A revised count is removed as it was
    and added as it is. The batch becomes visible in one rename, after all of
    it is written; one writer at a time may commit a given batch.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    target, written = path(f"{folder}/batch={batch}"), path(f"{folder}/_writing-{uuid.uuid4().hex}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return False
    signed = [rows.select(*KEYS, F.lit(sign).alias("documents"), (sign * F.col("tokens")).alias("tokens"))
              for rows, sign in ((added, 1), (removed, -1)) if rows is not None]
    changes = signed[0].unionByName(signed[1]) if len(signed) == 2 else signed[0]
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.parquet(written.toString())
    if not files.rename(written, target):
        raise OSError(f"cannot commit {written} as {target}")
    return True


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens for each source, language and tokenizer; keys without any document left are gone."""
    return (spark.read.schema(_DELTA).parquet(folder).groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where((F.col("documents") != 0) | (F.col("tokens") != 0)))
