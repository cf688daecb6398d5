"""Streaming click jobs: event-time and arrival-time window counts, archive, dedup.

All jobs decode with the same expressions as the batch reports, set
malformed messages aside into a quarantine folder, and keep their progress
in ``<work>/checkpoint*`` so that a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.parsing import CLICK_TIME_FORMAT, decode_utf8
from farebox.operators.messages import parse_json_stream
from farebox.operators.windows import arrival_time_count
from farebox.plans.clicks import late_clicks
from farebox.session import ensure_utc, run_dir
from farebox.sinks.topics import publish_messages
from farebox.sources.tables import read_parquet_or_empty
from farebox.sources.topics import TOPIC_DDL, partition_count, stream_topic
from farebox.streaming.closing import ClosingWindows, open_window_counts
from farebox.streaming.runner import (
    await_side,
    drains,
    idempotent_batch_writer,
    run_resumable,
)

COUNT_SCHEMA = "windowStart TIMESTAMP, windowEnd TIMESTAMP, page STRING, count BIGINT"


def _source(spark: SparkSession, topic_path: str, **kw) -> DataFrame:
    ensure_utc(spark)
    return stream_topic(spark, topic_path, **kw)


def publish_window_counts(
    counts: DataFrame,
    path: str | None,
    number: int,
    ts_format: str = CLICK_TIME_FORMAT,
    topic: str = "output",
    servers: str | None = None,
) -> None:
    """Publish window counts as keyless JSON with window bounds formatted by ``ts_format``.

    Publishing the same ``number`` again replaces its messages.
    """
    payload = F.to_json(F.struct("windowStart", "windowEnd", "page", "count"), {"timestampFormat": ts_format})
    publish_messages(counts, path, topic, None, payload, batch_id=number, servers=servers)


def _set_aside(stream: DataFrame, work: str, trigger: dict | None = None):
    """Valid decoded clicks, and the started side query that writes malformed
    ones, with their text, to ``work/quarantine`` (own checkpoint). The side
    query runs concurrently with the job's main query; pass it to
    ``await_side`` once the main query has run."""
    decoded = parse_json_stream(stream)
    bad = decoded.where(~F.col("valid")).select("partition", "offset", "arrival", "value")
    side = run_resumable(
        bad.writeStream.format("parquet").option("path", f"{work}/quarantine").outputMode("append"),
        f"{work}/checkpoint_quarantine",
        trigger,
        wait=False,
    )
    return decoded.where("valid"), side


def _close_windows(
    spark: SparkSession, topic_path: str, work: str, emit, size: str, slide: str | None, delay: str,
    trigger: dict | None, source_options: dict,
) -> None:
    """Count valid clicks per page and event-time window and ``emit`` every window once, when it closes.

    A drained topic is closed when it has been read to its end; a continuous
    run closes windows after each micro-batch.
    """
    valid, side = valid_click_stream(spark, topic_path, work, trigger, **source_options)
    known = 0 if drains(trigger) or source_options.get("servers") else partition_count(spark, topic_path)
    windows = ClosingWindows(spark, work, emit, delay, partitions=known)

    def count(batch: DataFrame, batch_id: int) -> None:
        windows.add(open_window_counts(batch, size, slide), batch_id)
        if not drains(trigger):
            windows.close()

    run_resumable(valid.writeStream.foreachBatch(count), f"{work}/checkpoint", trigger)
    if drains(trigger):
        windows.close(at_end=True)
    await_side(side, trigger)


def click_window_counts_stream(
    spark: SparkSession,
    topic_path: str,
    work: str,
    out_topic_path: str | None = None,
    size: str = "15 seconds",
    delay: str = "200 milliseconds",
    ts_format: str = CLICK_TIME_FORMAT,
    servers: str | None = None,
    trigger: dict | None = None,
    **source_options,
) -> DataFrame:
    """Count valid clicks per page per event-time window with ``delay`` of
    tolerated disorder; each closed window is published once as keyless
    JSON with bounds formatted by ``ts_format``. Returns the published counts.

    A window closes when the slowest partition has passed it, so the order in
    which partitions are read loses nothing (see ``ClosingWindows``)."""
    out_topic_path = out_topic_path or f"{work}/out_topic"

    def emit(counts: DataFrame, number: int) -> None:
        publish_window_counts(counts, out_topic_path, number, ts_format, servers=servers)

    _close_windows(spark, topic_path, work, emit, size, None, delay, trigger, source_options)
    published = read_parquet_or_empty(spark, out_topic_path, TOPIC_DDL)
    fields = F.from_json(F.col("value").cast("string"), COUNT_SCHEMA, {"timestampFormat": ts_format})
    return published.select(fields.alias("c")).select("c.*")


def click_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming 15-second window counts of the click topic, published as JSON."""
    return click_window_counts_stream(spark, f"{folder.rstrip('/')}/click_log.parquet", run_dir(spark, "click_window_counts"))


def click_sliding_window_counts_stream(
    spark: SparkSession, topic_path: str, work: str, size: str = "1 minute", slide: str = "15 seconds",
    delay: str = "200 milliseconds", trigger: dict | None = None, **source_options,
) -> DataFrame:
    """Count valid clicks per page over sliding event-time windows; each is
    stored once, when the slowest partition has passed it."""
    emit = idempotent_batch_writer(f"{work}/counts")
    _close_windows(spark, topic_path, work, emit, size, slide, delay, trigger, source_options)
    return read_parquet_or_empty(spark, f"{work}/counts", COUNT_SCHEMA)


def click_sliding_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming one-minute windows sliding every 15 seconds over the click topic."""
    return click_sliding_window_counts_stream(
        spark, f"{folder.rstrip('/')}/click_log.parquet", run_dir(spark, "click_sliding_window_counts")
    )


def valid_click_stream(spark: SparkSession, topic_path: str, work: str, trigger: dict | None = None, **source_options):
    """Valid clicks of a topic, and the side query that sets malformed messages aside (see ``await_side``)."""
    return _set_aside(_source(spark, topic_path, **source_options), work, trigger)


def click_counts_arrival_stream(
    spark: SparkSession, topic_path: str, work: str, size: str = "15 seconds", trigger: dict | None = None,
    **source_options,
) -> DataFrame:
    """Count valid clicks per page per window of arrival time.

    Every micro-batch writes the counts of its own messages, and reading adds
    them up. No state is kept and nothing is ever late, however the topic's
    partitions run ahead of each other.
    """
    valid, side = valid_click_stream(spark, topic_path, work, trigger, **source_options)
    write = idempotent_batch_writer(f"{work}/counts")
    run_resumable(
        valid.writeStream.foreachBatch(lambda batch, n: write(arrival_time_count(batch, "page", "arrival", size), n)),
        f"{work}/checkpoint",
        trigger,
    )
    await_side(side, trigger)
    counts = read_parquet_or_empty(spark, f"{work}/counts", COUNT_SCHEMA)
    return counts.groupBy("windowStart", "windowEnd", "page").agg(F.sum("count").alias("count"))


def click_counts_arrival_time(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming 15-second arrival-time window counts of the click topic."""
    return click_counts_arrival_stream(spark, f"{folder.rstrip('/')}/click_log.parquet", run_dir(spark, "click_counts_arrival"))


def click_late_side_output_stream(
    spark: SparkSession, topic_path: str, work: str, delay_ms: int = 200, size_seconds: int = 15,
    trigger: dict | None = None, **source_options,
) -> DataFrame:
    """Kept and dropped clicks of every window and page from which a watermark of ``delay_ms`` drops any.

    The stream stores each valid click once; lateness is decided over the
    stored arrivals, so it does not depend on where micro-batches end.
    """
    valid, side = valid_click_stream(spark, topic_path, work, trigger, **source_options)
    run_resumable(
        valid.select("event_time", "page", "arrival").writeStream.format("parquet").option("path", f"{work}/valid"),
        f"{work}/checkpoint",
        trigger,
    )
    await_side(side, trigger)
    stored = read_parquet_or_empty(spark, f"{work}/valid", "event_time TIMESTAMP, page STRING, arrival TIMESTAMP")
    counts = late_clicks(stored, delay_ms, size_seconds).groupBy(F.window("event_time", f"{size_seconds} seconds").alias("w"), "page")
    both = counts.agg(F.count_if(~F.col("late")).alias("count"), F.count_if("late").alias("late_count"))
    return both.where("late_count > 0").select(
        F.col("w.start").alias("windowStart"), F.col("w.end").alias("windowEnd"), "page", "count", "late_count"
    )


def click_window_counts_late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks that the 15-second window counts drop as late, beside those they keep."""
    work = run_dir(spark, "click_late_side_output")
    return click_late_side_output_stream(spark, f"{folder.rstrip('/')}/click_log.parquet", work)


ARCHIVE_SCHEMA = "partition INT, offset BIGINT, arrival TIMESTAMP, value STRING, arrival_date DATE"


def click_log_archive_stream(
    spark: SparkSession, topic_path: str, archive: str, checkpoint: str, trigger: dict | None = None, **source_options
) -> DataFrame:
    """Archive every message (malformed ones included) as decoded rows in
    Parquet partitioned by arrival date. The file sink's commit log and the
    checkpoint make each (partition, offset) land exactly once, across restarts."""
    stream = _source(spark, topic_path, **source_options)
    rows = stream.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        decode_utf8("value").alias("value"),
        F.to_date("timestamp").alias("arrival_date"),
    )
    run_resumable(
        rows.writeStream.format("parquet").option("path", archive).partitionBy("arrival_date").outputMode("append"),
        checkpoint,
        trigger,
    )
    return read_parquet_or_empty(spark, archive, ARCHIVE_SCHEMA).select(
        "partition", "offset", "arrival", "arrival_date", "value"
    )


def click_log_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the click topic to Parquet by arrival date."""
    work = run_dir(spark, "click_log_archive")
    return click_log_archive_stream(spark, f"{folder.rstrip('/')}/click_log.parquet", f"{work}/archive", f"{work}/checkpoint")


DEDUP_SCHEMA = """value BINARY, event_time TIMESTAMP, page STRING,
    first STRUCT<arrival: TIMESTAMP, partition: INT, offset: BIGINT>, deliveries BIGINT"""


def merge_deliveries(clicks: DataFrame, first: Column, deliveries: Column) -> DataFrame:
    """One row per distinct message value: its earliest delivery and how many there were."""
    return clicks.groupBy("value").agg(
        F.min("event_time").alias("event_time"),
        F.min("page").alias("page"),
        F.min(first).alias("first"),
        deliveries.cast("bigint").alias("deliveries"),
    )


def click_stream_dedup_stream(
    spark: SparkSession, topic_path: str, work: str, trigger: dict | None = None, **source_options
) -> DataFrame:
    """Collapse repeated deliveries (identical value bytes) of valid clicks.

    Every micro-batch writes the earliest delivery and the number of deliveries
    of its own messages; reading merges these by value. No state is kept, so
    repeats are found however late they come.
    """
    good, side = valid_click_stream(spark, topic_path, work, trigger, **source_options)
    write = idempotent_batch_writer(f"{work}/deliveries")
    delivery = F.struct("arrival", "partition", "offset")
    run_resumable(
        good.drop("value").withColumnRenamed("message", "value").writeStream.foreachBatch(
            lambda batch, n: write(merge_deliveries(batch, delivery, F.count("*")), n)
        ),
        f"{work}/checkpoint",
        trigger,
    )
    await_side(side, trigger)
    partial = read_parquet_or_empty(spark, f"{work}/deliveries", DEDUP_SCHEMA)
    return merge_deliveries(partial, F.col("first"), F.sum("deliveries")).select(
        "event_time",
        "page",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "deliveries",
    )


def click_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop repeated deliveries from the click stream."""
    return click_stream_dedup_stream(spark, f"{folder.rstrip('/')}/click_log.parquet", run_dir(spark, "click_stream_dedup"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Only the jobs whose drained result does not depend on micro-batch boundaries.

_VALID_CLICK_MESSAGES = """
  SELECT partition, "offset", arrival, value FROM (
    SELECT partition, "offset", timestamp AS arrival, decode(value) AS value,
           CASE WHEN json_valid(decode(value)) THEN json_extract_string(decode(value), '$.timestamp') END AS ts,
           CASE WHEN json_valid(decode(value)) THEN json_extract_string(decode(value), '$.page') END AS page
    FROM click_log)
  WHERE page IS NOT NULL
    AND CASE WHEN regexp_full_match(ts, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}')
             THEN try_strptime(ts, '%d-%m-%Y %H:%M:%S:%g') END IS NOT NULL
"""

CLICK_COUNTS_ARRIVAL_TIME_SQL = f"""
SELECT time_bucket(INTERVAL 15 SECOND, arrival::TIMESTAMP) AS windowStart,
       time_bucket(INTERVAL 15 SECOND, arrival::TIMESTAMP) + INTERVAL 15 SECOND AS windowEnd,
       json_extract_string(value, '$.page') AS page, count(*)::BIGINT AS count
FROM ({_VALID_CLICK_MESSAGES}) GROUP BY 1, 2, 3
"""

CLICK_LOG_ARCHIVE_SQL = """
SELECT partition, "offset", timestamp::TIMESTAMP AS arrival, timestamp::DATE AS arrival_date, decode(value) AS value
FROM click_log
"""

CLICK_STREAM_DEDUP_SQL = f"""
WITH v AS ({_VALID_CLICK_MESSAGES}),
k AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY arrival, partition, "offset") AS rn,
             count(*) OVER (PARTITION BY value) AS deliveries FROM v)
SELECT try_strptime(json_extract_string(value, '$.timestamp'), '%d-%m-%Y %H:%M:%S:%g') AS event_time,
       json_extract_string(value, '$.page') AS page, partition AS first_partition, "offset" AS first_offset,
       deliveries::BIGINT AS deliveries
FROM k WHERE rn = 1
"""
