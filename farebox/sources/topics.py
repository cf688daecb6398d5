"""Topics: partitioned message logs with Kafka's column layout.

Every topic reader and writer works on the layout
``key binary, value binary, topic string, partition int, offset bigint,
timestamp timestamp`` and has two transports:

* ``kafka`` -- Spark's Kafka source and sink (pass ``servers``);
* files -- a folder (or a single file) of Parquet in the same layout, used
  where no broker is reachable. Each publish lands in its own
  ``batch=<n>`` subfolder, so replaying a streaming micro-batch rewrites the
  same folder instead of appending twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]
TOPIC_DDL = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def partition_count(spark: SparkSession, path: str) -> int:
    """How many partitions the stored messages of a file topic have."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path).select("partition").distinct().count()


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_topic(
    spark: SparkSession,
    path: str | None,
    servers: str | None = None,
    topic: str | None = None,
    starting: str = "earliest",
    ending: str = "latest",
) -> DataFrame:
    """A topic as a batch table in topic layout.

    With Kafka, ``starting`` and ``ending`` (JSON per-partition offsets or
    ``earliest`` / ``latest``) bound the read, so a tail need not scan the
    whole log; the file transport reads every stored message.
    """
    if servers:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .option("endingOffsets", ending)
            .load()
            .select(*TOPIC_COLUMNS)
        )
    return spark.read.parquet(path).select(*TOPIC_COLUMNS)


def stream_topic(
    spark: SparkSession,
    path: str,
    servers: str | None = None,
    topic: str | None = None,
    starting: str = "earliest",
    fail_on_data_loss: bool = False,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic as an unbounded table in topic layout.

    ``max_offsets_per_trigger`` (Kafka) and ``max_files_per_trigger`` (files)
    cap each micro-batch, so a backlog is worked off in bounded steps.
    """
    if servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(*TOPIC_COLUMNS)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder).select(*TOPIC_COLUMNS)
    return reader.option("recursiveFileLookup", "true").parquet(path).select(*TOPIC_COLUMNS)
