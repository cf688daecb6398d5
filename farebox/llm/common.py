"""Text columns and table staging shared by the corpus jobs."""

from __future__ import annotations

from typing import TYPE_CHECKING

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import run_dir

if TYPE_CHECKING:
    import pandas as pd

ASCII_SPACE = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs one re-read and the plan above
    starts from a table of known size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. A pure ASCII text takes the fast built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def split_words(text: Column) -> Column:
    """Words between runs of ASCII white space; NULL or blank text has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(ASCII_SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE_RUN))


def count_chars(text: Column, kept: str) -> Column:
    """Characters of ``text`` in the regular-expression class body ``kept``."""
    return F.char_length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def columns_of(df: DataFrame) -> list[Column]:
    """The columns of ``df`` by quoted name."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]


def with_row_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add two hash columns of a row's doc_id and text, and name them.

    They find a document again after a shuffle without relying on unique or
    non-NULL ids, and come out the same when a lost task runs again.
    """
    long_key, short_key = free_name(docs, "row_key"), free_name(docs, "row_check")
    keyed = docs.select(
        *columns_of(docs), F.xxhash64("doc_id", "text").alias(long_key), F.hash("text", "doc_id").alias(short_key)
    )
    return keyed, [long_key, short_key]


def computed_once(df: DataFrame, keep: list[str], values: dict[str, Column]) -> DataFrame:
    """The ``keep`` columns and ``values``, each value evaluated once per row.

    Spark moves a filter below the projection it reads from and then repeats
    that projection's expressions inside the filter. It cannot move one below
    a generator, so the values come out of a one-row generator.
    """
    row = F.struct(*[v.alias(name) for name, v in values.items()])
    return df.select(*keep, F.inline(F.array(row)))


def padded_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of doubles, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out
