"""Column expressions shared by the jobs."""

from farebox.functions.parsing import (
    CLICK_TIME_FORMAT,
    click_document,
    click_time,
    decode_utf8,
    double_text,
    fleet_time,
    spend_fields,
    strict_time,
)
from farebox.functions.bands import MILE_BANDS, assign_bands

__all__ = [
    "CLICK_TIME_FORMAT",
    "MILE_BANDS",
    "assign_bands",
    "click_document",
    "click_time",
    "decode_utf8",
    "double_text",
    "fleet_time",
    "spend_fields",
    "strict_time",
]
