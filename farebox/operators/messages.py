"""Decoders for topic messages, shared by batch reports and streaming jobs.

Each is a single projection over the topic layout (``partition, offset,
value, timestamp``), so the same expressions run on a batch read of a topic
and on a stream, and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.parsing import CLICK_TIME_FORMAT, click_document, click_time, decode_utf8, spend_fields


def parse_json_stream(stream: DataFrame, ts_format: str = CLICK_TIME_FORMAT) -> DataFrame:
    """Turn a topic of JSON clicks into typed rows, keeping the message text.

    ``partition, offset, arrival, value, event_time, page, message, valid``, where
    ``message`` holds the bytes as received; a
    message that is not a JSON object, or lacks a parsable time or a page,
    has ``valid`` false. Serves batch and stream alike. The document comes out
    of a one-row generator: filters on its fields cannot move below that, where
    they would decode the JSON again.
    """
    decoded = stream.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        decode_utf8("value").alias("value"),
        F.col("value").alias("message"),
        F.inline(F.array(F.struct(click_document("value").alias("doc")))),
    )
    return decoded.select(
        "partition",
        "offset",
        "arrival",
        "value",
        click_time(F.col("doc.timestamp"), ts_format).alias("event_time"),
        F.col("doc.page").alias("page"),
        "message",
    ).withColumn("valid", F.col("event_time").isNotNull() & F.col("page").isNotNull())


def decode_clicks(log: DataFrame, ts_format: str = CLICK_TIME_FORMAT) -> DataFrame:
    """``partition, offset, event_time, page, valid, arrival`` for every click message."""
    return parse_json_stream(log, ts_format).select("partition", "offset", "event_time", "page", "valid", "arrival")


def decode_spend(feed: DataFrame) -> DataFrame:
    """``partition, offset, arrival, value_text, valid, account_id, amount, event_time``."""
    s = spend_fields("value")
    return feed.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        decode_utf8("value").alias("value_text"),
        s["valid"].alias("valid"),
        s["account_id"].alias("account_id"),
        s["amount"].alias("amount"),
        s["event_time"].alias("event_time"),
    )


def parse_csv_stream(messages: DataFrame, columns: list[str], sep: str = ",") -> DataFrame:
    """Turn a topic of delimited number lines into nullable double columns.

    ``partition, offset, text, valid`` plus one double per name in
    ``columns``. A line is valid with exactly ``len(columns)`` fields that
    each parse as a number after trimming spaces; otherwise its values are
    NULL where they do not parse. Works on batch and streaming frames.
    """
    text = decode_utf8("value")
    parts = F.split(text, sep, -1)
    values = [F.trim(F.get(parts, i)).try_cast("double") for i in range(len(columns))]
    valid = F.size(parts) == len(columns)
    for v in values:
        valid = valid & v.isNotNull()
    return messages.select(
        "partition",
        "offset",
        text.alias("text"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        *[v.alias(c) for v, c in zip(values, columns)],
    )
