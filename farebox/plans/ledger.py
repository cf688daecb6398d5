"""Transaction ledger reports.

``TransactionType`` arrives in several spellings ('debit', 'Debit', ' debit').
The warehouse-style queries match it exactly, as stored; the monthly and daily
net reports normalise it (trimmed, lower case) first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.aggregates import average_by_type, daily_average
from farebox.operators.rows import preview
from farebox.session import ensure_utc
from farebox.sources.tables import external_parquet_table, read_table

LEDGER_DDL = "SubmissionDate DATE, TransactionAmount DOUBLE, TransactionType STRING"


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "ledger")


def normalised_type():
    """Transaction type trimmed and lower-cased, so spelling variants group together."""
    return F.lower(F.trim(F.col("TransactionType")))


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def ledger_type_average_on_day(
    spark: SparkSession, folder: str, day: str = "2017-12-22", table: str = "ledger_external"
) -> DataFrame:
    """Mean amount per exact transaction type on one submission date, over the
    ledger files declared as an external Parquet table and queried in place."""
    ensure_utc(spark)
    ledger = external_parquet_table(spark, table, LEDGER_DDL, f"{folder.rstrip('/')}/ledger.parquet")
    return average_by_type(ledger, _date(day), "SubmissionDate", "TransactionType", "TransactionAmount", "AverageAmount")


def ledger_daily_debit_average(
    spark: SparkSession,
    folder: str,
    kind: str = "debit",
    start: str = "2017-10-01",
    end: str = "2017-10-06",
) -> DataFrame:
    """Mean amount per date of one exact type within [start, end), in date order."""
    return daily_average(
        _ledger(spark, folder), kind, _date(start), _date(end),
        "SubmissionDate", "TransactionType", "TransactionAmount", "AvgDebit",
    )


def ledger_table_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the ledger, all columns as stored."""
    return preview(_ledger(spark, folder), n)


def ledger_monthly_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and summed amount per month and normalised type."""
    return (
        _ledger(spark, folder)
        .groupBy(F.date_format("SubmissionDate", "yyyy-MM").alias("month"), normalised_type().alias("type"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("TransactionAmount").alias("total"))
    )


def ledger_daily_net(spark: SparkSession, folder: str) -> DataFrame:
    """Credits, debits and net per date, with the running net over all earlier dates."""
    t = normalised_type()
    rows = _ledger(spark, folder).where(
        t.isin("credit", "debit") & F.col("SubmissionDate").isNotNull() & F.col("TransactionAmount").isNotNull()
    )
    amount = F.col("TransactionAmount")
    daily = rows.groupBy("SubmissionDate").agg(
        F.sum(F.when(t == "credit", amount).otherwise(0.0)).alias("credits"),
        F.sum(F.when(t == "debit", amount).otherwise(0.0)).alias("debits"),
    ).withColumn("net", F.col("credits") - F.col("debits"))
    # One row per date: a single ordered pass over the (small) daily table.
    w = Window.orderBy("SubmissionDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_net", F.sum("net").over(w)).orderBy("SubmissionDate")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

LEDGER_TYPE_AVERAGE_ON_DAY_SQL = """
SELECT TransactionType, avg(TransactionAmount) AS AverageAmount FROM ledger
WHERE SubmissionDate = DATE '2017-12-22' GROUP BY 1
"""

LEDGER_DAILY_DEBIT_AVERAGE_SQL = """
SELECT SubmissionDate, avg(TransactionAmount) AS AvgDebit FROM ledger
WHERE TransactionType = 'debit' AND SubmissionDate >= DATE '2017-10-01' AND SubmissionDate < DATE '2017-10-06'
GROUP BY 1 ORDER BY 1
"""

LEDGER_MONTHLY_TYPE_TOTALS_SQL = """
SELECT strftime(SubmissionDate, '%Y-%m') AS month, lower(trim(TransactionType)) AS type,
       count(*)::BIGINT AS transactions, sum(TransactionAmount) AS total
FROM ledger GROUP BY 1, 2
"""

LEDGER_DAILY_NET_SQL = """
WITH d AS (
  SELECT SubmissionDate,
         coalesce(sum(TransactionAmount) FILTER (WHERE lower(trim(TransactionType)) = 'credit'), 0) AS credits,
         coalesce(sum(TransactionAmount) FILTER (WHERE lower(trim(TransactionType)) = 'debit'), 0) AS debits
  FROM ledger
  WHERE lower(trim(TransactionType)) IN ('credit', 'debit') AND SubmissionDate IS NOT NULL
    AND TransactionAmount IS NOT NULL
  GROUP BY 1)
SELECT SubmissionDate, credits, debits, credits - debits AS net,
       sum(credits - debits) OVER (ORDER BY SubmissionDate ROWS UNBOUNDED PRECEDING) AS running_net
FROM d ORDER BY 1
"""
