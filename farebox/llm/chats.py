"""Keep only the longest snapshot of each logged conversation and render it.

Chat logs often store a conversation again after every turn. A snapshot whose
turns all begin another, longer conversation says nothing new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.common import staged
from farebox.sources.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, n and two running hashes of the first n turns, for every n.

    Turns are ordered by turn, then role and text; each is hashed with its
    position, so the running exclusive-or depends on their order.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = turns.select("conv_id", "turn", "role", "text", F.row_number().over(in_order).alias("n"))
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    missing = F.col("role").isNull().cast("int") + 2 * F.col("text").isNull().cast("int")
    one, two = F.xxhash64("n", *said, missing), F.xxhash64(missing, *reversed(said), "n")
    return numbered.select("conv_id", "n", F.bit_xor(one).over(so_far).alias("h1"), F.bit_xor(two).over(so_far).alias("h2"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns)`` of conversations that no other one repeats or continues.

    Of equal conversations the smallest conv_id stays. Rows without a conv_id
    belong to no conversation.
    """
    prefixes = staged(turn_prefixes(turns), "turn_prefixes")
    length = prefixes.groupBy("conv_id").agg(F.max("n").alias("n"))
    whole = prefixes.join(length, ["conv_id", "n"])
    first = staged(whole.groupBy("n", "h1", "h2").agg(F.min("conv_id").alias("conv_id")), "whole_conversations")
    shorter = prefixes.join(length.withColumnRenamed("n", "total"), "conv_id").where("n < total")
    continued = shorter.select("n", "h1", "h2").distinct()
    return first.join(continued, ["n", "h1", "h2"], "left_anti").select("conv_id", F.col("n").cast("long").alias("n_turns"))


def _plain(text: Column) -> Column:
    """Text in which the turn markers cannot be mistaken for real ones."""
    out = F.coalesce(text, F.lit(""))
    for marker in (TURN_START, TURN_END):
        out = F.replace(out, F.lit(marker), F.lit(marker.replace("<|", "< |")))
    return out


def render_conversations(turns: DataFrame) -> DataFrame:
    """One training text per maximal conversation: conv_id, n_turns, text.

    Exactly repeated rows count once. NULL roles and texts render as empty.
    """
    clean = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").distinct()
    kept = maximal_conversations(clean)
    line = F.concat(F.lit(TURN_START), _plain(F.col("role")), F.lit("\n"), _plain(F.col("text")), F.lit(TURN_END + "\n"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("line"))))
    texts = clean.join(kept, "conv_id").groupBy("conv_id", "n_turns").agg(ordered.alias("turns"))
    return texts.select("conv_id", "n_turns", F.array_join(F.transform("turns", lambda t: t["line"]), "").alias("text"))


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """The ``conversations`` table collapsed and rendered."""
    return render_conversations(read_table(spark, folder, "conversations"))
