"""Merging deliveries of new and corrected fleet trips into a stored trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.parsing import fleet_time, month_text
from farebox.session import ensure_utc
from farebox.sinks.report_table import ReportTable, read_report_table

STORE_SCHEMA = (
    "unique_key STRING, taxi_id STRING, company STRING, start_time TIMESTAMP, month STRING, "
    "fare FLOAT, tips FLOAT, trip_total FLOAT, delivered BOOLEAN"
)


def stored_form(trips: DataFrame, delivered: bool) -> DataFrame:
    """Raw fleet trips as the store holds them; trips without a readable start are left out.

    They come in ranges of months, so one shuffle both finds the copies of a trip
    and brings the rows of a month together for writing. A trip comes once for each
    month that it is reported in; ``merge_trips`` stores it once.
    """
    ensure_utc(trips.sparkSession)
    timed = trips.withColumn("start_time", fleet_time("trip_start_timestamp")).where("start_time IS NOT NULL")
    typed = timed.withColumn("month", month_text("start_time")).withColumn("delivered", F.lit(delivered))
    rows, by_month = typed.select(*[c.split()[0] for c in STORE_SCHEMA.split(", ")]), ["month", "unique_key"]
    return rows.repartitionByRange(*by_month).dropDuplicates(by_month)


def merge_trips(trips: DataFrame, path: str) -> DataFrame:
    """Merge ``trips`` (see ``stored_form``) into the store at ``path`` and return the whole store.

    A trip replaces the stored one with its unique_key, also where that lies in
    another month. Only months that gain or lose a trip are written again.
    """
    spark = trips.sparkSession
    ReportTable(spark, path, ["unique_key"], F.col("month")).upsert(trips, moving=True, clustered=True)
    return read_report_table(spark, path, STORE_SCHEMA)
