"""Transaction feed reports in batch.

A message value is text 'account, amount, yyyy-MM-dd HH:mm:ss' (UTC);
spaces around fields are ignored. A message is valid with exactly three
fields, integer account and amount, and a parsable time. Repeated
deliveries each count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.messages import decode_spend
from farebox.operators.aggregates import total_by_account
from farebox.operators.windows import bucketed_running_sum
from farebox.session import ensure_utc, run_dir
from farebox.sinks.report_table import read_report_table, upsert_parquet
from farebox.sinks.topics import publish_keyed_text
from farebox.sources.tables import read_table

REPORT_SCHEMA = "account_id BIGINT, log_ts TIMESTAMP, amount BIGINT"
REPORT_KEYS = ["account_id", "log_ts"]


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "spend_feed")


def valid_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded transactions that passed validation."""
    return decode_spend(_feed(spark, folder)).where("valid")


def hourly_spend(valid: DataFrame) -> DataFrame:
    """Summed amount and message count per account and UTC hour."""
    return valid.groupBy("account_id", F.date_trunc("hour", "event_time").alias("log_ts")).agg(
        F.sum("amount").cast("bigint").alias("amount"), F.count(F.lit(1)).alias("messages")
    )


def top_spending_accounts(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the largest total spend (ties by account id)."""
    return (
        valid_spend(spark, folder)
        .groupBy("account_id")
        .agg(F.sum("amount").cast("bigint").alias("total"), F.count(F.lit(1)).alias("messages"))
        .orderBy(F.desc("total"), F.asc("account_id"))
        .limit(n)
    )


def spend_dashboard_totals(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """All-time spend per account as time-series rows ``(time, metric, value)``."""
    return total_by_account(valid_spend(spark, folder), "account_id", "amount", as_of)


def spend_hourly_totals_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly spend and message count per account over the whole feed."""
    return hourly_spend(valid_spend(spark, folder))


def spend_account_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum, min, max and mean of spend per account and UTC day."""
    return valid_spend(spark, folder).groupBy("account_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("amount").cast("bigint").alias("total"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.avg("amount").alias("avg_amount"),
    )


def spend_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Running spend per account in (event time, partition, offset) order.

    Split by event minute, so an account holding a large share of the feed
    is spread over many tasks.
    """
    v = valid_spend(spark, folder).select("partition", "offset", "account_id", "event_time", "amount")
    return bucketed_running_sum(
        v,
        "account_id",
        ["event_time", "partition", "offset"],
        "amount",
        F.date_trunc("minute", "event_time"),
        "running_total",
    ).select("partition", "offset", "account_id", "event_time", "amount", F.col("running_total").cast("bigint"))


def spend_feed_quarantine(spark: SparkSession, folder: str, quarantine_target: str | None = None) -> DataFrame:
    """Every message with its parsed values and validity; malformed ones are
    also written with their raw value to a quarantine table."""
    decoded = decode_spend(_feed(spark, folder))
    target = quarantine_target or run_dir(spark, "spend_quarantine")
    decoded.where(~F.col("valid")).select("partition", "offset", "arrival", F.col("value_text").alias("value")).write.mode(
        "overwrite"
    ).parquet(target)
    return decoded.select("partition", "offset", "valid", "account_id", "amount", "event_time")


def republish_lines(valid: DataFrame):
    """The wire form: key = account as 8 big-endian bytes, value = 'account, amount, time'."""
    return [
        F.col("account_id").cast("string"),
        F.col("amount").cast("string"),
        F.date_format("event_time", "yyyy-MM-dd HH:mm:ss"),
    ]


def spend_feed_republish(
    spark: SparkSession, folder: str, topic_path: str | None = None, topic: str = "transactions_clean", partitions: int = 3
) -> DataFrame:
    """Publish valid transactions as keyed 'account, amount, time' lines with
    event time as record time. Returns ``(key, value, timestamp)`` per message."""
    valid = valid_spend(spark, folder)
    topic_path = topic_path or run_dir(spark, "spend_republish")
    msgs = publish_keyed_text(
        valid, topic_path, topic, "account_id", republish_lines(valid), "event_time", partitions=partitions
    )
    return msgs.select("key", F.col("value").cast("string").alias("value"), "timestamp")


def spend_report_backfill(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Rebuild the hourly spend report from the whole feed, upserting on
    (account_id, log_ts): rows for other keys are kept, reruns change nothing."""
    table_path = table_path or run_dir(spark, "spend_report")
    hourly = hourly_spend(valid_spend(spark, folder)).select(*REPORT_KEYS, "amount")
    upsert_parquet(hourly, table_path, REPORT_KEYS, F.to_date("log_ts"))
    return read_report_table(spark, table_path, REPORT_SCHEMA)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_PARSED_SPEND = """
  SELECT partition, "offset", timestamp AS arrival, value,
         CASE WHEN n = 3 AND regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(m, '[+-]?[0-9]+')
                   AND try_cast(a AS BIGINT) IS NOT NULL AND try_cast(m AS BIGINT) IS NOT NULL
                   AND regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL
              THEN true ELSE false END AS valid,
         try_cast(a AS BIGINT) AS a_v, try_cast(m AS BIGINT) AS m_v, try_strptime(t, '%Y-%m-%d %H:%M:%S') AS t_v
  FROM (SELECT *, len(parts) AS n, trim(parts[1]) AS a, trim(parts[2]) AS m, trim(parts[3]) AS t
        FROM (SELECT *, string_split(decode(value), ',') AS parts FROM spend_feed))
"""
VALID_SPEND_SQL = f"""
  SELECT partition, "offset", a_v AS account_id, m_v AS amount, t_v AS event_time FROM ({_PARSED_SPEND}) WHERE valid
"""

TOP_SPENDING_ACCOUNTS_SQL = f"""
SELECT account_id, sum(amount)::BIGINT AS total, count(*)::BIGINT AS messages FROM ({VALID_SPEND_SQL})
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

SPEND_HOURLY_TOTALS_SQL = f"""
SELECT account_id, date_trunc('hour', event_time) AS log_ts, sum(amount)::BIGINT AS amount, count(*)::BIGINT AS messages
FROM ({VALID_SPEND_SQL}) GROUP BY 1, 2
"""

SPEND_REPORT_BACKFILL_SQL = f"""
SELECT account_id, date_trunc('hour', event_time) AS log_ts, sum(amount)::BIGINT AS amount
FROM ({VALID_SPEND_SQL}) GROUP BY 1, 2
"""

SPEND_ACCOUNT_DAILY_STATS_SQL = f"""
SELECT account_id, event_time::DATE AS day, count(*)::BIGINT AS messages, sum(amount)::BIGINT AS total,
       min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS avg_amount
FROM ({VALID_SPEND_SQL}) GROUP BY 1, 2
"""

SPEND_RUNNING_BALANCE_SQL = f"""
SELECT partition, "offset", account_id, event_time, amount,
       sum(amount) OVER (PARTITION BY account_id ORDER BY event_time, partition, "offset" ROWS UNBOUNDED PRECEDING)::BIGINT
         AS running_total
FROM ({VALID_SPEND_SQL})
"""

SPEND_FEED_QUARANTINE_SQL = f"""
SELECT partition, "offset", valid, CASE WHEN valid THEN a_v END AS account_id, CASE WHEN valid THEN m_v END AS amount,
       CASE WHEN valid THEN t_v END AS event_time
FROM ({_PARSED_SPEND})
"""

SPEND_FEED_REPUBLISH_SQL = f"""
SELECT unhex(lpad(hex(account_id), 16, '0')) AS key,
       account_id::VARCHAR || ', ' || amount::VARCHAR || ', ' || strftime(event_time, '%Y-%m-%d %H:%M:%S') AS value,
       event_time AS timestamp
FROM ({VALID_SPEND_SQL})
"""
