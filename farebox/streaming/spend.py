"""Streaming hourly spend report, upserted on (account_id, log_ts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.messages import decode_spend
from farebox.operators.windows import earlier_maximum
from farebox.plans.spend import REPORT_KEYS, REPORT_SCHEMA, VALID_SPEND_SQL
from farebox.session import ensure_utc, run_dir
from farebox.sinks.report_table import ReportTable, read_report_table, upsert_jdbc
from farebox.sources.tables import read_parquet_or_empty
from farebox.sources.topics import stream_topic
from farebox.streaming.changes import MergedChanges
from farebox.streaming.runner import await_side, idempotent_batch_writer, run_resumable


def windowed_spend(valid: DataFrame, size: str = "1 hour") -> DataFrame:
    """Summed amount per account and event-time bucket: ``account_id, log_ts, amount``."""
    sums = valid.groupBy("account_id", F.window("event_time", size).alias("w")).agg(F.sum("amount").cast("bigint").alias("amount"))
    return sums.select("account_id", F.col("w.start").alias("log_ts"), "amount")


def spend_report_upsert_stream(
    spark: SparkSession,
    topic_path: str,
    work: str,
    table_path: str | None = None,
    size: str = "1 hour",
    jdbc: dict | None = None,
    trigger: dict | None = None,
    **source_options,
) -> DataFrame:
    """Sum the transaction feed per account and event-time hour into a report table.

    Every micro-batch adds its own sums to the table, which also remembers the
    micro-batch, so a replay changes nothing. No state is kept and no event is
    too late, in whatever order the topic's partitions are read. Malformed
    messages go to ``work/quarantine``. ``jdbc`` (``url``, ``table``,
    ``properties``) also sends the changed rows to a database table with a MERGE.
    """
    ensure_utc(spark)
    table_path = table_path or f"{work}/report"
    decoded = decode_spend(stream_topic(spark, topic_path, **source_options))
    bad = decoded.where(~F.col("valid")).select("partition", "offset", "arrival", F.col("value_text").alias("value"))
    side = run_resumable(
        bad.writeStream.format("parquet").option("path", f"{work}/quarantine").outputMode("append"),
        f"{work}/checkpoint_quarantine",
        trigger,
        wait=False,
    )
    report = ReportTable(spark, table_path, REPORT_KEYS, F.to_date("log_ts"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        sums = windowed_spend(batch, size)
        report.upsert(sums, add=["amount"], source=work, change=batch_id)
        if jdbc:
            totals = read_report_table(spark, table_path, REPORT_SCHEMA).join(sums.select(*REPORT_KEYS), REPORT_KEYS, "left_semi")
            upsert_jdbc(totals, jdbc["url"], jdbc["table"], REPORT_KEYS, jdbc.get("properties"))

    run_resumable(decoded.where("valid").writeStream.foreachBatch(apply), f"{work}/checkpoint", trigger)
    await_side(side, trigger)
    return read_report_table(spark, table_path, REPORT_SCHEMA)


def spend_report_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming hourly spend report over the transaction topic."""
    return spend_report_upsert_stream(spark, f"{folder.rstrip('/')}/spend_feed.parquet", run_dir(spark, "spend_report_upsert"))


SPEND_SCHEMA = "partition INT, offset BIGINT, account_id BIGINT, amount BIGINT, event_time TIMESTAMP"


def late_spend(valid: DataFrame, delay: str = "1 minute", slice_offsets: int = 10_000) -> DataFrame:
    """Per account and hour with dropped transactions: what a watermark of ``delay`` keeps and drops.

    A transaction is dropped when its hour had ended by the greatest event time
    at smaller offsets of its partition, less the delay.
    """
    seen = earlier_maximum(valid, "event_time", "partition", "offset", slice_offsets, "_prior")
    hour = F.date_trunc("hour", "event_time")
    closed = hour + F.expr("INTERVAL 1 HOUR") <= F.col("_prior") - F.expr(f"INTERVAL {delay}")
    marked = seen.withColumn("log_ts", hour).withColumn("late", F.coalesce(closed, F.lit(False)))
    kept, dropped = F.when(~F.col("late"), F.col("amount")), F.when(F.col("late"), F.col("amount"))
    sums = marked.groupBy("account_id", "log_ts").agg(
        F.coalesce(F.sum(kept), F.lit(0)).alias("amount"),
        F.sum(dropped).alias("late_amount"),
        F.count_if("late").alias("late_messages"),
    )
    return sums.where("late_messages > 0")


def spend_late_events_stream(
    spark: SparkSession, topic_path: str, work: str, delay: str = "1 minute", trigger: dict | None = None, **source_options
) -> DataFrame:
    """``late_spend`` of a transaction topic; the stream stores every message once, malformed ones apart."""
    ensure_utc(spark)
    decoded = decode_spend(stream_topic(spark, topic_path, **source_options))
    columns = [c.split()[0] for c in SPEND_SCHEMA.split(", ")]
    for rows, name in ((decoded.where("valid").select(*columns), "valid"),
                       (decoded.where("NOT valid").select("partition", "offset", "arrival", "value_text"), "quarantine")):
        run_resumable(rows.writeStream.format("parquet").option("path", f"{work}/{name}"), f"{work}/checkpoint_{name}", trigger)
    return late_spend(read_parquet_or_empty(spark, f"{work}/valid", SPEND_SCHEMA), delay)


def spend_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Spend that a one-minute watermark drops, beside what it keeps."""
    return spend_late_events_stream(spark, f"{folder.rstrip('/')}/spend_feed.parquet", run_dir(spark, "spend_late_events"))


ALERT_SCHEMA = "partition INT, offset BIGINT, account_id BIGINT, event_time TIMESTAMP, test_amount BIGINT, amount BIGINT"


def flag_test_charges(charges: DataFrame, tiny: int = 10, large: int = 500, slice_offsets: int = 10_000) -> DataFrame:
    """Charges above ``large`` whose directly preceding charge, by offset, was below ``tiny``.

    Charges precede each other within an account and partition, which are
    ordered in slices, so a busy account is spread over many tasks.
    """
    rows = charges.withColumn("_series", F.struct("partition", "account_id")).withColumn("_charge", F.struct("offset", "amount"))
    seen = earlier_maximum(rows, "_charge", "_series", "offset", slice_offsets, "_previous")
    found = seen.withColumn("test_amount", F.col("_previous.amount")).where((F.col("amount") > large) & (F.col("test_amount") < tiny))
    return found.drop("_series", "_charge", "_previous")


def latest_charges(charges: DataFrame) -> DataFrame:
    """The last charge, by offset, of every account and partition."""
    rest = F.max(F.struct("offset", "amount", "event_time")).alias("last")
    last = charges.groupBy("partition", "account_id").agg(rest)
    return last.select("partition", "last.offset", "account_id", "last.amount", "last.event_time")


def spend_test_charge_alerts_stream(
    spark: SparkSession, topic_path: str, work: str, tiny: int = 10, large: int = 500, trigger: dict | None = None,
    **source_options,
) -> DataFrame:
    """Alerts for a tiny charge followed directly by a large one on the same account.

    The last charge of every account is kept in ``work/last`` as small change
    files (``MergedChanges``), and a micro-batch reads those of its own accounts.
    So an alert also spans batches and restarts, and a replayed batch rewrites
    its own alerts. Malformed messages go to ``work/quarantine``.
    """
    ensure_utc(spark)
    columns = [c.split()[0] for c in SPEND_SCHEMA.split(", ")]
    decoded = decode_spend(stream_topic(spark, topic_path, **source_options))
    write_alerts, write_bad = (idempotent_batch_writer(f"{work}/{d}") for d in ("alerts", "quarantine"))
    last = MergedChanges(spark, f"{work}/last", SPEND_SCHEMA, latest_charges)

    def watch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        fresh = batch.where("valid").select(*columns)
        known = last.read(batch_id).join(fresh.select("partition", "account_id").distinct(), ["partition", "account_id"], "left_semi")
        charges = fresh.withColumn("fresh", F.lit(True)).unionByName(known.withColumn("fresh", F.lit(False)))
        alerts = flag_test_charges(charges, tiny, large).where("fresh")
        write_alerts(alerts.select("partition", "offset", "account_id", "event_time", "test_amount", "amount"), batch_id)
        last.write(latest_charges(fresh), batch_id)
        write_bad(batch.where("NOT valid").select("partition", "offset", "arrival", "value_text"), batch_id)
        batch.unpersist()

    run_resumable(decoded.writeStream.foreachBatch(watch), f"{work}/checkpoint", trigger)
    alerts = read_parquet_or_empty(spark, f"{work}/alerts", ALERT_SCHEMA)
    return alerts.select(*[c.split()[0] for c in ALERT_SCHEMA.split(", ")])


def spend_test_charge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Large charges that directly follow a tiny one on the same account, over the transaction topic."""
    return spend_test_charge_alerts_stream(spark, f"{folder.rstrip('/')}/spend_feed.parquet", run_dir(spark, "spend_alerts"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

SPEND_TEST_CHARGE_ALERTS_SQL = f"""
SELECT * FROM (
  SELECT partition, "offset", account_id, event_time,
         lag(amount) OVER (PARTITION BY partition, account_id ORDER BY "offset") AS test_amount, amount
  FROM ({VALID_SPEND_SQL}))
WHERE amount > 500 AND test_amount < 10
"""
