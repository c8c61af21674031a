"""Structured Streaming jobs over export files arriving in a landing folder.

Every job reads Parquet files from a folder as they arrive (one file per
micro-batch, in arrival order), keeps its progress and state in a checkpoint
folder on shared storage, and runs with the available-now trigger: it
processes whatever has arrived and stops. Run it again later, or after a
crash, and it resumes from the checkpoint without re-emitting or losing rows.

For very large key spaces (deduplication keeps every key seen), configure the
RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state lives on local
disk with incremental checkpoints instead of executor memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.columns import cents, money
from agora.functions.rules import sentiment
from agora.sources.ingest import ANY_AGE
from agora.sources.schemas import ORDER_ITEMS, ORDER_REVIEWS, ORDERS
from agora.plans.staging import stg_orders


def _source(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", ANY_AGE).parquet(folder))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _overwrite_sink(path: str):
    """foreachBatch sink writing a complete result in place of the previous one.

    Each batch writes its full result to a folder named after the batch; the
    job commit's ``_SUCCESS`` marker makes it current, so a reader never sees
    a half-written result and a replayed batch rewrites the same folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(path, f"batch={batch_id:012d}")
        batch.write.mode("overwrite").parquet(target)

    return write


def _upsert_sink(path: str):
    """foreachBatch sink for update mode: each batch's changed rows go to a folder of their own.

    A replayed batch rewrites its own folder, so the sink is idempotent; the
    current value of a key is the row from the latest batch that changed it
    (``current_values``).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    return write


def current_values(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest row per key across the batch folders of an upsert sink."""
    from agora.operators.ranking import latest_per_key

    updates = spark.read.parquet(path)
    values = [c for c in updates.columns if c not in keys and c != "batch"]
    return latest_per_key(updates, keys, order=["batch"], values=values)


def latest_complete_result(spark: SparkSession, path: str) -> DataFrame:
    """The result written by the most recent batch of an overwrite sink."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    batches = sorted(
        st.getPath().getName() for st in fs.listStatus(jvm_path)
        if st.getPath().getName().startswith("batch=")
        and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )
    if not batches:
        raise FileNotFoundError(f"no batch results under {path}")
    return spark.read.parquet(os.path.join(path, batches[-1]))


# --------------------------------------------------------------------------- #
def dedup_order_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str) -> DataFrame:
    """Emit each order the first time its id is seen; later copies are dropped.

    Late rows are kept: there is no watermark, so the set of seen ids is kept
    in the state store for good. Returns the emitted orders.
    """
    orders = _source(spark, source_dir, ORDERS)
    first_seen = orders.dropDuplicates(["order_id"])
    _run(
        first_seen.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output_dir)
        .outputMode("append")
    )
    return spark.read.schema(ORDERS).parquet(output_dir)


def review_sentiment_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str) -> DataFrame:
    """Running review counts per creation day and sentiment; repeated rows count once.

    No row is discarded for lateness. The result has at most three rows per
    day, so each batch writes it complete. Returns the latest complete counts.
    """
    reviews = _source(spark, source_dir, ORDER_REVIEWS).dropDuplicates(["order_id", "review_id"])
    counts = reviews.groupBy(
        F.to_date("review_creation_date").alias("day"), sentiment("review_score").alias("sentiment")
    ).agg(F.count(F.lit(1)).alias("reviews"))
    _run(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_sink(output_dir))
    )
    return latest_complete_result(spark, output_dir)


def seller_daily_stream(spark: SparkSession, items_dir: str, orders: DataFrame, output_dir: str,
                        checkpoint: str) -> DataFrame:
    """Per seller and purchase day, delivered items and revenue, kept up to date as items arrive.

    Items join the (static, deduplicated) orders on ``order_id``; items of
    unknown or undelivered orders drop out and repeated item rows count once.
    The aggregate runs in update mode: each micro-batch writes only the
    seller-days it changed, so the work per batch follows the batch, not the
    history.
    """
    delivered = stg_orders(orders).where(F.col("order_status") == "delivered").select(
        "order_id", F.to_date("purchased_at").alias("day"))
    items = _source(spark, items_dir, ORDER_ITEMS).dropDuplicates(["order_id", "order_item_id"])
    joined = items.join(delivered, "order_id", "inner")
    per_day = joined.groupBy("seller_id", "day").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(cents("price") + cents("freight_value")).alias("_cents"),
    ).select("seller_id", "day", "items", money("_cents").alias("revenue"))
    _run(
        per_day.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_sink(output_dir))
    )
    return current_values(spark, output_dir, ["seller_id", "day"])


def late_order_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str,
                      delay_seconds: int = 24 * 3600) -> DataFrame:
    """Orders that arrive too late for an event-time watermark of ``delay_seconds`` on purchase time.

    The watermark follows Structured Streaming's rule: during a batch it is the
    greatest purchase time seen in earlier batches minus the delay, and rows
    older than it are late. Each batch records its running maximum under
    ``<output_dir>/progress`` and its late rows under ``<output_dir>/late``,
    both keyed by batch id, so a replayed batch rewrites the same files.
    Returns the late rows with the watermark they missed.
    """
    progress_dir = os.path.join(output_dir, "progress")
    late_dir = os.path.join(output_dir, "late")
    ts = "order_purchase_timestamp"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        prev_max = None
        if _exists(session, progress_dir):
            earlier = session.read.parquet(progress_dir).where(F.col("batch_id") < batch_id)
            prev_max = earlier.agg(F.max("max_event_time")).first()[0]
        batch_max = batch.agg(F.max(ts)).first()[0]
        running = max([t for t in (prev_max, batch_max) if t is not None], default=None)
        if prev_max is not None:
            watermark = (F.lit(prev_max.isoformat(sep=" ")).cast("timestamp_ntz")
                         - F.expr(f"INTERVAL {delay_seconds} SECONDS"))
            late = batch.where(F.col(ts) < watermark).withColumn("watermark", watermark)
        else:
            late = batch.limit(0).withColumn("watermark", F.lit(None).cast("timestamp_ntz"))
        late.write.mode("overwrite").parquet(os.path.join(late_dir, f"batch_id={batch_id}"))
        session.createDataFrame([(running,)], "max_event_time timestamp_ntz").write.mode("overwrite").parquet(
            os.path.join(progress_dir, f"batch_id={batch_id}"))

    orders = _source(spark, source_dir, ORDERS)
    _run(orders.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle))
    return spark.read.parquet(late_dir)
