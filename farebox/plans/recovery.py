"""Replaying topics after an outage, every message as it was."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.parsing import click_document, click_time, decode_utf8, strict_time
from farebox.session import ensure_utc, run_dir
from farebox.sinks.topics import kafka_rows
from farebox.sources.tables import read_table
from farebox.sources.topics import TOPIC_COLUMNS, TOPIC_SCHEMA


def click_event_time() -> Column:
    """The time that a click message states, whatever its page."""
    return click_time(click_document("value")["timestamp"])


def spend_event_time() -> Column:
    """The time that a transaction message of three fields states, whatever the other two hold."""
    parts = F.split(decode_utf8("value"), ",", -1)
    return F.when(F.size(parts) == 3, strict_time(F.trim(F.get(parts, 2))))


def replay_messages(messages: DataFrame, event_time: Column, path: str, servers: str | None = None) -> DataFrame:
    """Write a topic's messages unchanged, with their event time as record time, and return them.

    Messages without an event time keep their own. Files hold ranges of
    (partition, offset) in order, and a rerun replaces them. Kafka sets record
    time and offset itself: there one task sends each partition in offset order
    and the event time travels in a header.
    """
    timed = F.coalesce(event_time, F.col("timestamp")).alias("timestamp")
    columns = [timed if c == "timestamp" else F.col(c) for c in TOPIC_COLUMNS]
    if servers:
        sent = messages.select(*columns)
        ordered = sent.repartition("partition").sortWithinPartitions("partition", "offset")
        kafka_rows(ordered, own_partitions=True).write.format("kafka").option("kafka.bootstrap.servers", servers).save()
        return sent
    # Ranges are cut before the values are decoded, so sampling them only reads.
    ordered = messages.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
    ordered.select(*columns).write.mode("overwrite").parquet(path)
    return messages.sparkSession.read.schema(TOPIC_SCHEMA).parquet(path)


def topic_recovery_replay(spark: SparkSession, folder: str, target: str | None = None, servers: str | None = None) -> DataFrame:
    """Replay the click and the transaction topic below ``target``; one row per message of both."""
    ensure_utc(spark)
    target = target or run_dir(spark, "topic_recovery")
    clicks = replay_messages(read_table(spark, folder, "click_log"), click_event_time(), f"{target}/clicks", servers)
    spend = replay_messages(read_table(spark, folder, "spend_feed"), spend_event_time(), f"{target}/transactions", servers)
    return clicks.unionByName(spend).select(
        "topic", "partition", "offset", "key", "value", F.col("timestamp").alias("record_time")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

TOPIC_RECOVERY_REPLAY_SQL = """
WITH c AS (SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                          THEN json_extract_string(decode(value), '$.timestamp') END AS t FROM click_log),
s AS (SELECT *, CASE WHEN len(string_split(decode(value), ',')) = 3 THEN trim(string_split(decode(value), ',')[3]) END AS t
      FROM spend_feed)
SELECT topic, partition, "offset", key, value,
       coalesce(CASE WHEN regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}')
                     THEN try_strptime(t, '%d-%m-%Y %H:%M:%S:%g') END, timestamp::TIMESTAMP) AS record_time FROM c
UNION ALL
SELECT topic, partition, "offset", key, value,
       coalesce(CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END, timestamp::TIMESTAMP) FROM s
"""
