"""Jobs over the training-data tables: one function of ``(spark, data_dir)`` each.

``data_dir`` holds ``documents``, ``pages``, ``conversations``,
``embeddings`` and ``benchmark`` as Parquet. Each job applies one operator to a whole table and
returns a compact result for every row: counts, ids and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import (
    bpe,
    decontamination,
    exact_search,
    language,
    near_duplicates,
    outliers,
    pii,
    repeats,
    source_divergence,
    token_counts,
    warc,
)
from agora.llm.storage import new_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ranks_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    ids = bpe.encode(table(spark, data_dir, "documents"), ranks_file())
    digests = F.struct("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"))
    both = bpe.decode(ids.select(digests.alias("document"), "ids"), ranks_file(), id_col="document")
    return both.select("document.*", F.sha2("bytes", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from those outside a held-out quarter."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it is kept, judged against its language and source."""
    return outliers.quality_verdicts(table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what patterns find, and all spans."""
    docs = table(spark, data_dir, "documents")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"], span["end"])), ",")

    by_pattern = F.filter("spans", lambda span: span["by_pattern"])
    kinds = F.transform(by_pattern, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in pii.KINDS]
    return pii.personal_data(docs, pii.train(docs)).select(
        "doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives on the shared storage and read back."""
    folder = new_folder(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), folder, roll_bytes=16 << 20, shard_bytes=32 << 20)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens by source, language and tokenizer: estimates for all documents first, then revised by exact counts."""
    docs = table(spark, data_dir, "documents")
    version = "byte_bpe_50k"
    folder = new_folder(spark, "token-totals")
    estimates = docs.select("source", "lang", F.lit(version).alias("tokenizer"),
                            F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / 4).alias("tokens"))
    token_counts.apply_batch(spark, folder, "estimates", added=estimates)
    exact = token_counts.count_tokens(docs, {version: ranks_file(f"{version}.tiktoken")})
    token_counts.apply_batch(spark, folder, "exact-counts", added=exact, removed=estimates)
    return token_counts.totals(spark, folder)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark question, with the question and how much of it they contain."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages of 400 bytes that start more than once, and a digest of the rest."""
    docs = table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    cut = repeats.remove_repeats(docs).select(
        "doc_id", F.octet_length("kept").alias("left"), F.size("spans").alias("cuts"),
        F.sha2("kept", 256).alias("cut_sha256"))
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text.cast("binary"), 256).alias("sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.coalesce("left", "n_bytes")).alias("n_removed"),
        F.coalesce("cuts", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates: at least 85 % of four-word shingles in common."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), words=4, percent=85)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    return exact_search.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their use of words, and the words that mark each."""
    return source_divergence.source_divergence(table(spark, data_dir, "documents"))
