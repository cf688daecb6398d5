"""Aggregations. All of them combine map-side before the shuffle, so a hot
key costs one partial row per task, not one row per record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positive_value_stats(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Over values above 0: total, max, min, mean rounded to 0 places and
    population standard deviation rounded to 2 places (both half up).

    Zero, negative and NULL values are left out of every measure. Without
    ``by`` the result is one row even for empty input (total 0, NULLs).
    """
    v = F.col(column).cast("double")
    kept = df.where(v > 0)
    aggs = [
        F.count(v).alias("total"),
        F.max(v).alias("max_dist"),
        F.min(v).alias("min_dist"),
        F.round(F.avg(v), 0).alias("avg_dist"),
        F.round(F.stddev_pop(v), 2).alias("std"),
    ]
    if by:
        return kept.groupBy(*by).agg(*aggs)
    return kept.agg(*aggs)


def count_by_hour(df: DataFrame, ts: Column | str) -> DataFrame:
    """Rows per hour of day 0-23 of ``ts``, busiest first; rows without a time are left out."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (
        df.where(ts.isNotNull())
        .groupBy(F.hour(ts).cast("int").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("total_trips"))
        .orderBy(F.desc("total_trips"), F.asc("hour_of_day"))
    )


def count_rows(df: DataFrame, where: Column | None = None, name: str = "cnt") -> DataFrame:
    """Count all rows, or those passing ``where`` (NULL tests fail)."""
    if where is not None:
        df = df.where(where)
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, columns: list[str], limit: int = 10) -> DataFrame:
    """Up to ``limit`` distinct combinations of ``columns``; which ones is unspecified."""
    return df.select(*columns).distinct().limit(limit)


def count_by_month(df: DataFrame, ts: Column | str, name: str = "month", count_name: str = "count") -> DataFrame:
    """Rows per 'yyyy-MM' of ``ts``; rows without a time are left out.

    Rows are grouped by the month's first instant and only the per-month
    results are formatted as text.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (
        df.where(ts.isNotNull())
        .groupBy(F.date_trunc("month", ts).alias("_month"))
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(F.date_format("_month", "yyyy-MM").alias(name), count_name)
    )


def group_summary(
    df: DataFrame,
    keys: list[str],
    aggs: list[Column],
    order: list[Column],
    where: Column | None = None,
    n: int | None = 10,
) -> DataFrame:
    """Filter, group, aggregate and keep the first ``n`` groups in ``order``.

    ``orderBy`` directly followed by ``limit`` is planned as a per-task
    top-n and a final merge, never a full sort.
    """
    if where is not None:
        df = df.where(where)
    out = df.groupBy(*keys).agg(*aggs).orderBy(*order)
    return out.limit(n) if n else out


def top_groups(df: DataFrame, key: str, measure: Column, name: str, n: int = 10) -> DataFrame:
    """The ``n`` groups of ``key`` with the largest summed ``measure`` (NULL sums last, ties by key)."""
    return group_summary(
        df, [key], [F.sum(measure).alias(name)], [F.desc_nulls_last(name), F.asc_nulls_last(key)], n=n
    )


def total_by_account(df: DataFrame, account: str, amount: str, as_of=None) -> DataFrame:
    """All-time totals as time-series rows ``(time, metric, value)``.

    ``time`` is ``as_of`` (the query time when not given), ``metric`` the
    account as decimal text.
    """
    when = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    per_account = df.groupBy(account).agg(F.sum(amount).cast("bigint").alias("value"))
    return per_account.select(when.alias("time"), F.col(account).cast("string").alias("metric"), "value")


def average_by_type(df: DataFrame, day, date_col: str, type_col: str, amount_col: str, name: str) -> DataFrame:
    """Mean amount per exact type on one date (NULL dates never match)."""
    return df.where(F.col(date_col) == F.lit(day)).groupBy(type_col).agg(F.avg(amount_col).alias(name))


def daily_average(
    df: DataFrame, kind: str, start, end, date_col: str, type_col: str, amount_col: str, name: str
) -> DataFrame:
    """Mean amount per date for one exact type, dates in [start, end), in date order."""
    return (
        df.where((F.col(type_col) == F.lit(kind)) & (F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end)))
        .groupBy(date_col)
        .agg(F.avg(amount_col).alias(name))
        .orderBy(date_col)
    )
