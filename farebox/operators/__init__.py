"""Reusable DataFrame -> DataFrame building blocks."""

from farebox.operators.aggregates import (
    average_by_type,
    count_by_hour,
    count_by_month,
    count_rows,
    daily_average,
    distinct_values,
    group_summary,
    positive_value_stats,
    top_groups,
    total_by_account,
)
from farebox.operators.messages import decode_clicks, decode_spend, parse_csv_stream, parse_json_stream
from farebox.operators.rows import filter_rows, preview, sort_rows, top_rows
from farebox.operators.joins import lookup_columns, lookup_either_key
from farebox.operators.windows import (
    arrival_time_count,
    bucketed_running_sum,
    period_change,
    share_of_total,
    top_n_per_group,
    trailing_average,
    tumbling_count,
)

__all__ = [
    "arrival_time_count",
    "average_by_type",
    "decode_clicks",
    "decode_spend",
    "parse_csv_stream",
    "parse_json_stream",
    "tumbling_count",
    "bucketed_running_sum",
    "count_by_month",
    "daily_average",
    "filter_rows",
    "group_summary",
    "preview",
    "sort_rows",
    "top_groups",
    "top_rows",
    "total_by_account",
    "count_by_hour",
    "count_rows",
    "distinct_values",
    "lookup_columns",
    "lookup_either_key",
    "period_change",
    "positive_value_stats",
    "share_of_total",
    "top_n_per_group",
    "trailing_average",
]
