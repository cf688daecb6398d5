"""Publishing rows to topics (Kafka, or the Parquet file transport)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets in the file transport: a publish numbered n owns [n << 40, (n + 1) << 40).
_BATCH_SHIFT = 40


def publish_messages(
    df: DataFrame,
    path: str | None,
    topic: str,
    key: Column | None,
    value: Column,
    timestamp: Column | None = None,
    partitions: int | None = None,
    batch_id: int | None = None,
    servers: str | None = None,
) -> DataFrame:
    """Publish one message per row and return the messages as written.

    With ``partitions`` given, keyed messages go to partition ``hash(key) mod
    partitions`` and keyless ones are spread evenly. Without it the file
    transport has one partition and Kafka chooses. With ``servers`` the rows go
    to Kafka (see ``kafka_rows``). Otherwise they are written to
    ``path/batch=<batch_id>``; rewriting the same ``batch_id`` replaces that
    publish, which makes a replayed micro-batch idempotent. File-transport
    offsets are unique and increase within each partition.
    """
    spread = F.lit(partitions or 1)
    key_col = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    part = (
        F.pmod(F.xxhash64(key_col), spread).cast("int")
        if key is not None
        else F.pmod(F.monotonically_increasing_id(), spread).cast("int")
    )
    msgs = df.select(
        key_col.alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        part.alias("partition"),
        (timestamp if timestamp is not None else F.current_timestamp()).cast("timestamp").alias("timestamp"),
    )
    if servers:
        rows = kafka_rows(msgs, own_partitions=partitions is not None)
        rows.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
        return msgs
    if batch_id is None:
        batch_id = _next_batch_id(df.sparkSession, path)
    out = msgs.withColumn(
        "offset", F.lit(batch_id << _BATCH_SHIFT) + F.monotonically_increasing_id()
    ).select("key", "value", "topic", "partition", "offset", "timestamp")
    out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")
    return out


def kafka_rows(messages: DataFrame, own_partitions: bool) -> DataFrame:
    """The columns that Spark's Kafka sink takes.

    The sink sets the record time itself, so the message's time travels as
    text in the header ``event_time``. Kafka picks the partition unless
    ``own_partitions`` asks for the one in ``messages``.
    """
    when = F.encode(F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"), "UTF-8")
    headers = F.array(F.struct(F.lit("event_time").alias("key"), when.alias("value"))).alias("headers")
    return messages.select("key", "value", "topic", headers, *(["partition"] if own_partitions else []))


def _next_batch_id(spark, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return 0
    ids = [
        int(s.getPath().getName().split("=", 1)[1])
        for s in fs.listStatus(p)
        if s.getPath().getName().startswith("batch=")
    ]
    return max(ids) + 1 if ids else 0


def publish_json(df: DataFrame, path: str | None, topic: str, key_is_payload: bool = False, **kw) -> DataFrame:
    """Each row as compact JSON; optionally the payload doubles as the key."""
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return publish_messages(df, path, topic, payload if key_is_payload else None, payload, **kw)


def publish_keyed_text(
    df: DataFrame,
    path: str | None,
    topic: str,
    key: str,
    fields: list[Column],
    ts: str,
    sep: str = ", ",
    **kw,
) -> DataFrame:
    """Text lines ``f1<sep>f2...`` keyed by a long as 8 big-endian bytes, record time ``ts``."""
    key_bytes = F.unhex(F.lpad(F.hex(F.col(key).cast("bigint")), 16, "0"))
    return publish_messages(df, path, topic, key_bytes, F.concat_ws(sep, *fields), F.col(ts), **kw)
