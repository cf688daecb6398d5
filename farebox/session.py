"""Session-level helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """All text times in the data are UTC; parse and format them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, staged tables and models there, so every executor
    sees them and a lost executor loses nothing. Raises when it is not set:
    a machine-local fallback would break on a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/farebox/{name}/{uuid.uuid4().hex}"


def tune_for_scale(spark: SparkSession, shuffle_partitions: int | None = None, advisory_mb: int = 256) -> None:
    """Runtime settings for large inputs.

    Adaptive execution re-plans at stage boundaries: it merges small shuffle
    partitions towards ``advisory_mb``, splits skewed join partitions and
    turns joins into broadcasts only when the measured side is small.
    ``shuffle_partitions`` is the upper bound it coalesces from; size it so
    a partition of the largest shuffle fits an executor core's memory.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_mb}m",
        "spark.sql.files.maxPartitionBytes": f"{min(advisory_mb, 512)}m",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for k, v in conf.items():
        spark.conf.set(k, v)
