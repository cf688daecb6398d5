"""Pages that get no click for a while, the sign of a broken page or of lost messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.plans.clicks import VALID_CLICKS_SQL
from farebox.session import run_dir
from farebox.streaming.changes import MergedChanges
from farebox.streaming.clicks import valid_click_stream
from farebox.streaming.runner import await_side, run_resumable

RUN_SCHEMA = "page STRING, first TIMESTAMP, last TIMESTAMP"


def merged_runs(runs: DataFrame, gap_seconds: int) -> DataFrame:
    """Runs of clicks (page, first, last) with those joined that lie at most ``gap_seconds`` apart."""
    in_order = Window.partitionBy("page").orderBy("first", "last")
    reached = F.max(F.unix_micros("last")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.unix_micros("first") - reached > gap_seconds * 1_000_000)
    numbered = runs.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("page", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def click_runs(clicks: DataFrame, gap_seconds: int) -> DataFrame:
    """One short run per page and ``gap_seconds`` of the clock, so that a busy page is small before it is ordered."""
    slot = F.floor(F.unix_micros("event_time") / (gap_seconds * 1_000_000))
    spans = clicks.groupBy("page", slot.alias("slot")).agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    return spans.drop("slot")


def silences_between(runs: DataFrame) -> DataFrame:
    """The gaps between a page's runs."""
    following = F.lead("first").over(Window.partitionBy("page").orderBy("first"))
    gaps = runs.select("page", F.col("last").alias("silent_from"), following.alias("silent_until")).where("silent_until IS NOT NULL")
    seconds = (F.unix_micros("silent_until") - F.unix_micros("silent_from")) / 1_000_000
    return gaps.withColumn("silent_seconds", seconds)


def click_page_silences_stream(
    spark: SparkSession, topic_path: str, work: str, gap_seconds: int = 300, trigger: dict | None = None, **source_options
) -> DataFrame:
    """Silences of more than ``gap_seconds`` between clicks on a page: page, silent_from, silent_until, silent_seconds.

    The stream keeps runs of clicks without a silence (``MergedChanges``), whose
    number does not grow with the clicks in them. A late click joins, extends or
    adds a run, which corrects the silences around it; order and repeats of
    messages do not matter. Malformed messages go to ``work/quarantine``.
    """
    valid, side = valid_click_stream(spark, topic_path, work, trigger, **source_options)
    runs = MergedChanges(spark, f"{work}/runs", RUN_SCHEMA, lambda rows: merged_runs(rows, gap_seconds))
    run_resumable(
        valid.writeStream.foreachBatch(lambda batch, n: runs.write(click_runs(batch, gap_seconds), n)), f"{work}/checkpoint", trigger
    )
    await_side(side, trigger)
    return silences_between(runs.read(runs.batches()))


def click_page_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of over five minutes on the pages of the click topic."""
    return click_page_silences_stream(spark, f"{folder.rstrip('/')}/click_log.parquet", run_dir(spark, "click_page_silences"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CLICK_PAGE_SILENCES_SQL = f"""
WITH g AS (SELECT page, event_time AS silent_from, lead(event_time) OVER (PARTITION BY page ORDER BY event_time) AS silent_until
           FROM ({VALID_CLICKS_SQL}))
SELECT *, epoch_us(silent_until - silent_from) / 1000000 AS silent_seconds FROM g WHERE silent_until - silent_from > INTERVAL 5 MINUTE
"""
