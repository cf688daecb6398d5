"""Window operators.

Unpartitioned windows (``period_change`` and ``share_of_total`` without
``partition_by``, ``trailing_average``) run in a single task, so they are
meant for already-aggregated input: one row per period. Per-group windows
over raw rows split hot groups (``bucketed_running_sum``) or let Spark cut
each task's rows to the top n before the shuffle (``top_n_per_group``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices whose maxima one task orders: an hour of one-second slices.
SPAN_SLICES = 3600


def _order(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def period_change(
    df: DataFrame,
    period: str,
    measure: str,
    out: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """``measure`` minus its value in the previous period present; 0 for the first.

    Missing periods are not filled in: a gap compares with an older period.
    """
    w = Window.orderBy(F.asc_nulls_last(period))
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.asc_nulls_last(period))
    prev = F.lag(F.col(measure)).over(w)
    return df.withColumn(out, F.col(measure) - F.coalesce(prev, F.col(measure)))


def share_of_total(
    df: DataFrame, measure: str, out: str, partition_by: list[str] | None = None
) -> DataFrame:
    """``measure`` divided by its sum over the partition (all rows without one); NULL when that sum is 0."""
    w = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    return df.withColumn(out, F.try_divide(F.col(measure).cast("double"), F.sum(measure).over(w)))


def top_n_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_cols`` order, numbered 1..n.

    ``row_number`` with a ``<= n`` filter lets Spark keep only each task's
    top n rows per group before the shuffle, so a hot group costs n rows per
    task. ``order_cols`` should be a total order for repeatable results.
    """
    w = Window.partitionBy(*group_cols).orderBy(*_order(order_cols))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def trailing_average(df: DataFrame, date_col: str, value_col: str, days: int, out: str) -> DataFrame:
    """Mean of ``value_col`` over the ``days`` calendar dates ending on each row's date.

    Dates missing from the input count as 0. Expects one row per date.
    """
    day_no = F.unix_date(F.col(date_col))
    w = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    return df.withColumn(out, F.sum(value_col).over(w) / F.lit(float(days)))


def bucketed_running_sum(
    df: DataFrame,
    key: str,
    order_cols: list,
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``order_cols`` order, split by ``bucket``.

    ``bucket`` must be non-decreasing along the order (for example the hour
    of the ordering time). Each (key, bucket) slice is summed on its own, and
    the totals of earlier slices are carried in from a small per-slice
    table, so one hot key is spread over many tasks instead of one.
    """
    sliced = df.withColumn("_bucket", bucket)
    w_local = (
        Window.partitionBy(key, "_bucket")
        .orderBy(*_order(order_cols))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = sliced.withColumn("_local", F.sum(value).over(w_local))
    slices = sliced.groupBy(key, "_bucket").agg(F.sum(value).alias("_slice"))
    w_carry = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.withColumn("_carry", F.coalesce(F.sum("_slice").over(w_carry), F.lit(0))).drop("_slice")
    return (
        local.join(carry, [key, "_bucket"])
        .withColumn(out, F.col("_local") + F.col("_carry"))
        .drop("_bucket", "_local", "_carry")
    )


def earlier_maximum(df: DataFrame, value: str, by: str, order: str, slice_size: int, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``by`` with a strictly smaller ``order``.

    ``order`` is a whole number. Rows are ordered within slices of
    ``slice_size``, slices within spans of ``SPAN_SLICES``, and only one
    maximum per span is ordered over a whole group.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(order) / F.lit(slice_size)))
    within = Window.partitionBy(by, "_slice").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    tops = sliced.groupBy(by, "_slice").agg(F.max(value).alias("_top"))
    tops = tops.withColumn("_span", F.floor(F.col("_slice") / F.lit(SPAN_SLICES)))
    in_span = Window.partitionBy(by, "_span").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    over_spans = Window.partitionBy(by).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = tops.groupBy(by, "_span").agg(F.max("_top").alias("_span_top"))
    spans = spans.select(by, "_span", F.max("_span_top").over(over_spans).alias("_before_span"))
    carry = (
        tops.withColumn("_in_span", F.max("_top").over(in_span))
        .join(spans, [by, "_span"])
        .select(by, "_slice", F.greatest("_in_span", "_before_span").alias("_before"))
    )
    joined = sliced.withColumn("_within", F.max(value).over(within)).join(carry, [by, "_slice"])
    return joined.withColumn(out, F.greatest("_within", "_before")).drop("_slice", "_within", "_before")


def tumbling_count(
    stream: DataFrame, key: str, ts: str, size: str = "15 seconds", slide: str | None = None
) -> DataFrame:
    """Events per ``key`` per epoch-aligned ``size`` window of ``ts`` (sliding
    by ``slide`` when given): ``windowStart, windowEnd, <key>, count``.

    A batch gets every non-empty window with all of its events.
    """
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (
        stream.groupBy(w.alias("w"), key)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("windowStart"), F.col("w.end").alias("windowEnd"), key, "count")
    )


def arrival_time_count(clicks: DataFrame, key: str, arrival: str | None = "arrival", size: str = "15 seconds") -> DataFrame:
    """``tumbling_count`` over arrival time instead of event time.

    ``arrival`` names a recorded arrival column (a topic's record time); with
    ``None`` the clock at processing is used instead. Counts add up, so a
    stream counts each micro-batch on its own.
    """
    if arrival is None:
        clicks, arrival = clicks.withColumn("_processed_at", F.current_timestamp()), "_processed_at"
    return tumbling_count(clicks, key, arrival, size)
