"""Labelling numbers by the first range they fall in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip-mile bands: (label, lower bound or None, upper bound); bounds inclusive
# except the first band, which is "below 5". Values between bands (15.5, 25.5),
# above 100 and NULL fall to 'other'.
MILE_BANDS = [
    ("1_trip_miles_lt4", None, 5),
    ("2_trip_miles5_15", 5, 15),
    ("3_trip_miles16_25", 16, 25),
    ("4_trip_miles26_100", 26, 100),
]


def assign_bands(c, bands=MILE_BANDS, default: str = "other") -> Column:
    """First matching band label: ``lo is None`` means ``c < hi``, else ``lo <= c <= hi``."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, lo, hi in bands:
        test = (c < hi) if lo is None else c.between(lo, hi)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(default))
