"""Row selection and ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows for which ``predicate`` is true; a NULL test drops the row.

    Simple comparisons on scan columns are pushed into the Parquet reader.
    """
    return df.where(predicate)


def sort_rows(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Total order by ``keys``; give NULL placement explicitly (``asc_nulls_last`` ...)."""
    return df.orderBy(*keys)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows, for inspection; which rows is unspecified."""
    return df.limit(n)


def top_rows(df: DataFrame, where: Column | None, by: str, n: int, tiebreak: list[Column | str]) -> DataFrame:
    """The ``n`` largest rows by ``by`` among those passing ``where`` (a top-k, not a full sort)."""
    if where is not None:
        df = df.where(where)
    return df.orderBy(F.desc(by), *tiebreak).limit(n)
