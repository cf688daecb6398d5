"""Click topic reports in batch: decoding, window counts, rollups, tails.

A click message's value is JSON ``{"timestamp": "dd-MM-yyyy HH:mm:ss:SSS",
"page": "/shop"}`` (24-hour clock, UTC). A message is valid when both fields
parse and are non-NULL; page text is kept exactly as sent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.parsing import decode_utf8
from farebox.operators.messages import decode_clicks
from farebox.operators.windows import earlier_maximum, top_n_per_group, tumbling_count
from farebox.session import ensure_utc
from farebox.sources.tables import read_table

WINDOW = "15 seconds"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "click_log")


def valid_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded clicks that have both a parsable time and a page."""
    return decode_clicks(_log(spark, folder)).where("valid")


def click_json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every click message decoded, with a validity flag."""
    return decode_clicks(_log(spark, folder))


def click_window_counts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per page per 15-second window over the whole log, late or not."""
    return tumbling_count(valid_clicks(spark, folder), "page", "event_time", WINDOW)


def click_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per page per UTC hour of event time."""
    return valid_clicks(spark, folder).groupBy(
        F.date_trunc("hour", "event_time").alias("hour_start"), "page"
    ).agg(F.count(F.lit(1)).alias("clicks"))


def click_busiest_page_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per 15-second window, the page with most clicks (ties: smallest page text)."""
    counts = tumbling_count(valid_clicks(spark, folder), "page", "event_time", WINDOW)
    per_window = Window.partitionBy("windowStart")
    ranked = counts.withColumn("window_total", F.sum("count").over(per_window))
    top = top_n_per_group(ranked, ["windowStart"], [F.desc("count"), F.asc("page")], 1)
    return top.select("windowStart", "page", "count", "window_total")


def tail_starts(log: DataFrame, n: int) -> DataFrame:
    """Where the last ``n`` messages of each partition begin, found without reading message bodies."""
    last = top_n_per_group(log.select("partition", "offset"), ["partition"], [F.desc("offset")], n)
    return last.groupBy("partition").agg(F.min("offset").alias("first"))


def topic_tail(log: DataFrame, n: int = 5) -> DataFrame:
    """The last ``min(n, size)`` messages of every partition, value decoded as UTF-8."""
    firsts = tail_starts(log, n).collect()  # one row per topic partition
    wanted = [(F.col("partition") == r["partition"]) & (F.col("offset") >= r["first"]) for r in firsts]
    last = log.where(reduce(Column.__or__, wanted, F.lit(False)))
    return last.select("partition", "offset", decode_utf8("value").alias("value")).orderBy("partition", "offset")


def topic_partition_tail(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The last ``n`` messages of every partition of the click topic."""
    return topic_tail(_log(spark, folder), n)


def late_clicks(clicks: DataFrame, delay_ms: int = 200, size_seconds: int = 15, slice_seconds: int = 1) -> DataFrame:
    """Mark valid clicks a streaming job would drop as late.

    A click is late when its window had already closed on arrival: its
    window end is at or below the watermark, the greatest event time of all
    messages that arrived strictly earlier minus ``delay_ms``.
    """
    dated = clicks.withColumn("_us", F.unix_micros("arrival")).withColumn("_all", F.lit(0))
    prior = earlier_maximum(dated, "event_time", "_all", "_us", slice_seconds * 1_000_000, "_prior")
    window_end_ms = (F.floor(F.unix_millis("event_time") / (size_seconds * 1000)) + 1) * (size_seconds * 1000)
    late = F.coalesce(window_end_ms <= F.unix_millis("_prior") - delay_ms, F.lit(False))
    return prior.withColumn("late", late).drop("_us", "_all", "_prior")


def click_late_event_count(spark: SparkSession, folder: str, delay_ms: int = 200) -> DataFrame:
    """Per page: valid clicks, and those dropped as arriving after their
    15-second window closed under a ``delay_ms`` watermark."""
    marked = late_clicks(valid_clicks(spark, folder), delay_ms)
    return marked.groupBy("page").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("late").cast("int")).cast("bigint").alias("dropped"),
    ).withColumn("dropped_share", F.col("dropped") / F.col("events"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_DECODED_CLICKS = """
  SELECT partition, "offset", timestamp AS arrival,
         CASE WHEN regexp_full_match(ts, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}')
              THEN try_strptime(ts, '%d-%m-%Y %H:%M:%S:%g') END AS event_time, page
  FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN json_extract_string(decode(value), '$.timestamp') END AS ts,
               CASE WHEN json_valid(decode(value)) THEN json_extract_string(decode(value), '$.page') END AS page
        FROM click_log)
"""
VALID_CLICKS_SQL = f"SELECT * FROM ({_DECODED_CLICKS}) WHERE event_time IS NOT NULL AND page IS NOT NULL"

CLICK_JSON_PARSE_SQL = f"""
SELECT partition, "offset", event_time, page, event_time IS NOT NULL AND page IS NOT NULL AS valid,
       arrival::TIMESTAMP AS arrival
FROM ({_DECODED_CLICKS})
"""

CLICK_WINDOW_COUNTS_BATCH_SQL = f"""
SELECT time_bucket(INTERVAL 15 SECOND, event_time) AS windowStart,
       time_bucket(INTERVAL 15 SECOND, event_time) + INTERVAL 15 SECOND AS windowEnd, page, count(*)::BIGINT AS count
FROM ({VALID_CLICKS_SQL}) GROUP BY 1, 2, 3
"""

CLICK_HOURLY_ROLLUP_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, page, count(*)::BIGINT AS clicks
FROM ({VALID_CLICKS_SQL}) GROUP BY 1, 2
"""

CLICK_BUSIEST_PAGE_PER_WINDOW_SQL = f"""
WITH c AS (SELECT time_bucket(INTERVAL 15 SECOND, event_time) AS windowStart, page, count(*)::BIGINT AS count
           FROM ({VALID_CLICKS_SQL}) GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY windowStart ORDER BY count DESC, page) AS rn,
             sum(count) OVER (PARTITION BY windowStart)::BIGINT AS window_total FROM c)
SELECT windowStart, page, count, window_total FROM k WHERE rn = 1
"""

TOPIC_PARTITION_TAIL_SQL = """
SELECT partition, "offset", decode(value) AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY partition ORDER BY "offset" DESC) AS rn FROM click_log)
WHERE rn <= 5 ORDER BY 1, 2
"""
