"""Heuristic quality rules as one threshold table over text statistics.

Every statistic is a built-in column expression, so a whole corpus is judged in
one scan without a shuffle or a user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import columns_of, computed_once, count_chars, split_words
from farebox.sources.tables import read_table

SYMBOLS = r"#*$%&|<>"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that for it was on are as with be by this not or from at which "
    "der die und das den von zu mit ist im für nicht ein eine auf dem des sich "
    "le la les et des en un une du est que dans qui pour par sur pas au "
    "el los las y del se por con para una su no al lo como"
).split()


@dataclass(frozen=True)
class Threshold:
    """A document of at least ``from_words`` words fails outside ``least`` to ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


THRESHOLDS = (
    Threshold("mean_word_chars", least=2.0, most=20.0),
    Threshold("symbols_per_word", most=0.1),
    Threshold("exclamations_per_word", most=0.3),
    Threshold("stop_word_share", least=0.01, from_words=100),
    Threshold("repeated_line_share", most=0.5),
    Threshold("echoed_word_share", most=0.2),
)


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


MEASURES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "echoed_word_share": ("n_echoed_words", "n_words"),
}


def text_counts(docs: DataFrame, carry: list[Column], repeats: bool = True) -> DataFrame:
    """The ``carry`` columns and the counts that the rules compare, one row per document.

    n_words, word_chars (characters in words), n_symbols, n_exclamations,
    n_lines (lines with a word), n_dup_lines (of those, equal to an earlier
    one), n_stop_words, n_echoed_words (equal to the word before) and, with
    ``repeats``, n_repeat_words: words inside five-word windows that occur
    more than once. NULL text counts as empty.
    """
    own = [f"carry_{i}" for i in range(len(carry))]
    text = F.coalesce(F.col("text"), F.lit(""))
    n = F.size("w")
    rows = docs.select(*[c.alias(o) for c, o in zip(carry, own)], text.alias("t"), split_words(text).alias("w"))
    position = F.when(n >= WINDOW, F.sequence(F.lit(0), n - WINDOW)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(position, lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(WINDOW)]))
    lines = F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select("*", lines.alias("l"), *([hashes.alias("h")] if repeats else []))
    counts = {
        "n_words": n,
        "word_chars": F.char_length(F.array_join("w", "")),
        "n_symbols": count_chars(F.col("t"), SYMBOLS),
        "n_exclamations": count_chars(F.col("t"), "!"),
        "n_lines": F.size("l"),
        "n_dup_lines": F.size("l") - F.size(F.array_distinct("l")),
        "n_stop_words": F.size(F.filter("w", lambda w: w.isin(STOP_WORDS))),
        "n_echoed_words": F.size(F.filter("w", lambda w, i: w == F.get("w", i - 1))),
    }
    if repeats:
        # Sorted by hash, equal windows are neighbours; only texts that have any are sorted.
        nothing = F.array().cast("array<struct<hash:bigint,at:int>>")
        ordered = F.sort_array(F.transform("h", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        rows = rows.withColumn("s", F.when(F.size(F.array_distinct("h")) < F.size("h"), ordered).otherwise(nothing))
        again = F.filter(
            "s",
            lambda x, i: F.coalesce(x["hash"] == F.get("s", i - 1)["hash"], F.lit(False))
            | F.coalesce(x["hash"] == F.get("s", i + 1)["hash"], F.lit(False)),
        )
        covered = F.aggregate(
            F.sort_array(F.transform(again, lambda x: x["at"])),
            F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
            lambda done, at: F.struct(
                (done["words"] + at + WINDOW - F.greatest(at, done["end"])).alias("words"), (at + WINDOW).alias("end")
            ),
            lambda done: done["words"],
        )
        counts["n_repeat_words"] = covered
    return computed_once(rows, own, {name: c.cast("long") for name, c in counts.items()})


def verdict(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """One boolean column over the counts: true where no threshold is broken."""
    passed = F.lit(True)
    for t in thresholds:
        value = _ratio(*MEASURES[t.measure])
        inside = F.lit(True)
        if t.least is not None:
            inside = inside & (value >= t.least)
        if t.most is not None:
            inside = inside & (value <= t.most)
        passed = passed & (inside | (F.col("n_words") < t.from_words))
    return passed


BASE_FAILED = "n_words < 10 OR n_repeat_words * 100 > n_words * 20"


def judge(docs: DataFrame, carry: list[Column], thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """``text_counts`` with ``base_failed`` (too short or repetitive) and ``kept``."""
    counts = text_counts(docs, carry).withColumn("base_failed", F.expr(BASE_FAILED))
    return counts.withColumn("kept", ~F.col("base_failed") & verdict(thresholds))


def keep_good_text(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged."""
    judged = judge(docs, columns_of(docs), thresholds).where("kept")
    return judged.select(*[F.col(f"carry_{i}").alias(c) for i, c in enumerate(docs.columns)])


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict for every row of ``documents``."""
    judged = judge(read_table(spark, folder, "documents"), [F.col("doc_id")])
    return judged.select(
        F.col("carry_0").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_stop_words", "n_exclamations", "n_echoed_words",
    )
