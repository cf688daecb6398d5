"""Drop lines that many documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import ASCII_SPACE, ascii_lower, columns_of, free_name, staged, with_row_key
from farebox.sources.tables import read_table


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(docs: DataFrame, keys: list[str], min_chars: int, min_docs: int) -> DataFrame:
    """Positions of the lines to drop, one ``(keys, dropped array<int>)`` row per document that loses any.

    Lines are compared by two hashes of their normalised form. Only hashes and
    positions are shuffled, and a line's holders are counted before they meet.
    """
    lines = docs.select("doc_id", *keys, F.posexplode(_lines(ascii_lower(F.col("text")))).alias("position", "line"))
    line = F.btrim("line", F.lit(ASCII_SPACE))
    hashed = staged(
        lines.where(F.char_length(line) >= min_chars).select(
            "doc_id", *keys, "position", F.xxhash64(line).alias("line_hash"), F.hash(line).alias("line_check")
        ),
        "line_hashes",
    )
    # Written first: adaptive execution splits a frequent line's join partition
    # only where both sides come straight from a shuffle.
    shared = staged(
        hashed.groupBy("line_hash", "line_check")
        .agg(F.count_distinct("doc_id").alias("holders"), F.min("doc_id").alias("keeper"))
        .where(F.col("holders") >= min_docs),
        "shared_lines",
    )
    return (
        hashed.join(shared, ["line_hash", "line_check"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(*keys)
        .agg(F.collect_set("position").alias("dropped"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without ASCII white space at its ends and with A-Z
    lower-cased. Keys of at least ``min_chars`` characters found in at least
    ``min_docs`` documents stay only in the smallest doc_id that holds them,
    where all their lines stay. Rows without a doc_id do not count as holders.
    NULL or empty text is one empty line. If ``docs`` has columns named
    n_lines or n_dropped already, the new ones get an underscore.
    """
    keyed, keys = with_row_key(docs)
    drops = repeated_lines(keyed, keys, min_chars, min_docs)
    dropped, lines = free_name(keyed, "dropped"), free_name(keyed, "lines")
    joined = keyed.join(drops.withColumnRenamed("dropped", dropped), keys, "left").withColumn(lines, _lines(F.col("text")))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(dropped))
    text = F.when(F.col(dropped).isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    )
    columns = [text.alias(c) if c == "text" else col for c, col in zip(docs.columns, columns_of(docs))]
    return joined.select(
        *columns,
        F.size(lines).cast("long").alias(free_name(docs, "n_lines")),
        F.coalesce(F.size(dropped), F.lit(0)).cast("long").alias(free_name(docs, "n_dropped")),
    )


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, dropped lines and a digest of what remains, for every row of ``documents``."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
