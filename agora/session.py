"""Session helpers: the shared checkpoint folder, tables saved there and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and switches joins to
# broadcast when a side's measured size is under the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


class CheckpointDirMissing(RuntimeError):
    """The job needs a reliable checkpoint folder and none is configured."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    The folder must be on storage every executor can reach (HDFS, S3, a shared
    mount); jobs that cut lineage write there so that a lost executor never
    loses the only copy of an intermediate result.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise CheckpointDirMissing(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "this job cuts lineage with a reliable checkpoint"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether results can be saved in a shared checkpoint folder."""
    try:
        checkpoint_dir(spark)
    except CheckpointDirMissing:
        return False
    return True


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that does not exist yet, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several later steps read, and return it as read back.

    The plan behind it is not computed again, and losing an executor loses
    none of it. The folder stays until the checkpoint folder is cleared.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
