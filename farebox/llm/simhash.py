"""Near-duplicate documents by SimHash fingerprints.

A fingerprint keeps, for each of 64 bits, the majority vote of the hashes of a
text's word shingles. Texts that differ in a few words differ in a few bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import ascii_lower, columns_of, split_words, staged, with_row_key
from farebox.llm.components import connected_components
from farebox.sources.tables import read_table

SMALL_BUCKET = 32


def fingerprints(docs: DataFrame, shingle_words: int = 3, carry: list[str] | None = None) -> DataFrame:
    """The ``carry`` columns (doc_id unless given) and ``fingerprint bigint``, a row per row of ``docs``.

    A text with fewer words than a shingle is one shingle; a NULL or blank
    text has fingerprint 0. Bits are counted two to a 64-bit sum, which holds
    for texts of up to 2**31 shingles.
    """
    carry = carry or ["doc_id"]
    words = docs.select(
        *carry, F.monotonically_increasing_id().alias("row"), split_words(ascii_lower(F.col("text"))).alias("w")
    )
    # Exploding positions keeps the hashing in generated code; get() gives NULL
    # beyond the last word, which concat_ws leaves out.
    last = F.greatest(F.size("w") - shingle_words, F.lit(0))
    shingles = words.select("*", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    parts = [F.get("w", F.col("i") + k) for k in range(shingle_words)]
    votes = (
        shingles.select(*carry, "row", F.when(F.size("w") > 0, F.xxhash64(F.concat_ws(" ", *parts))).alias("h"))
        .groupBy("row", *carry)
        .agg(
            F.count("h").alias("n"),
            *[
                F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(0x100000001))).alias(f"s{k}")
                for k in range(32)
            ],
        )
    )

    def bit(count: Column, position: int) -> Column:
        return F.when(count * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), position)).otherwise(F.lit(0).cast("long"))

    bits = [bit(F.col(f"s{k}").bitwiseAND(F.lit(0xFFFFFFFF)), k) for k in range(32)]
    bits += [bit(F.shiftrightunsigned(f"s{k}", 32), k + 32) for k in range(32)]
    return votes.select(*carry, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def block_masks(max_bits: int) -> list[int]:
    """Masks that keep two of ``max_bits + 2`` equal-width blocks.

    At most ``max_bits`` blocks hold a differing bit, so two fingerprints that
    close agree under at least one mask.
    """
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` (0 to 2).

    Fingerprints that share two blocks meet in a bucket. Buckets of up to
    ``SMALL_BUCKET`` members are joined with themselves and the Hamming
    distance checked. Larger ones would give a square number of pairs, so their
    members are linked through the values halfway between two close
    fingerprints: all that reach a value by flipping (at distance 2) or
    clearing (at distance 1) one bit lie within the distance of each other, and
    they are 65 at most. Both ways are exact.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    keyed = prints.select(
        "fingerprint",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("value"))
                    for i, m in enumerate(block_masks(max_bits))
                ]
            )
        ),
    )
    shared = keyed.groupBy("block", "value").agg(F.count("*").alias("members")).where("members > 1")
    met = staged(keyed.join(shared, ["block", "value"]), "simhash_buckets")
    small = met.where(F.col("members") <= SMALL_BUCKET)
    left = small.select("block", "value", F.col("fingerprint").alias("a"))
    right = small.select("block", "value", F.col("fingerprint").alias("b"))
    pairs = (
        left.join(right, ["block", "value"])
        .where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )
    crowded = met.where(F.col("members") > SMALL_BUCKET).select("fingerprint").distinct()
    one_bit = [_signed(1 << k) for k in range(64)]
    own = F.col("fingerprint")
    if max_bits == 2:
        halfway = [(0, own), *[(0, own.bitwiseXOR(F.lit(m))) for m in one_bit]]
    else:
        halfway = [(k, own.bitwiseAND(F.lit(~m))) for k, m in enumerate(one_bit[: 64 * max_bits])] or [(0, own)]
    stars = (
        crowded.select(
            "fingerprint", F.inline(F.array(*[F.struct(F.lit(k).alias("bit"), v.alias("halfway")) for k, v in halfway]))
        )
        .groupBy("bit", "halfway")
        .agg(F.collect_list("fingerprint").alias("f"))
        .where(F.size("f") > 1)
        .select(F.explode("f").alias("a"), F.array_min("f").alias("b"))
        .where("a > b")
    )
    return pairs.unionAll(stars)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, carry: list[str] | None = None
) -> DataFrame:
    """Groups of documents linked by fingerprints within ``max_bits`` bits.

    Returns one row per row of ``docs``: the ``carry`` columns (doc_id unless
    given, which must be among them), ``fingerprint`` (bigint),
    ``component_id`` (smallest doc_id of the group, NULL if none has an id)
    and ``root`` (the group's smallest fingerprint). Copies share a
    fingerprint and are grouped before any comparison, so a large group of
    copies costs one candidate. An empty table gives an empty result.
    """
    carry = carry or ["doc_id"]
    each = staged(fingerprints(docs, shingle_words, carry), "simhash_fingerprints")
    distinct = each.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(close_pairs(distinct.select("fingerprint"), max_bits))
    rooted = staged(
        distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
            "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
        ),
        "simhash_roots",
    )
    first = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    # Written first, so that the join below can split a fingerprint with many copies.
    groups = staged(rooted.join(first, "root").select("fingerprint", "root", "component_id"), "simhash_groups")
    return each.join(groups, "fingerprint").select(*carry, "fingerprint", "component_id", "root")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with one row left of every near-duplicate group.

    The row with the smallest doc_id stays; rows without an id come last, and
    rows that share an id are ordered by a hash of their text.
    """
    keyed, keys = with_row_key(docs)
    groups = near_duplicate_groups(
        keyed.select("doc_id", "text", *keys), shingle_words, max_bits, carry=["doc_id", *keys]
    )
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", *keys)
    chosen = groups.groupBy("root").agg(F.min(order).alias("first")).select(*[F.col(f"first.{k}") for k in keys])
    return keyed.join(chosen, keys, "left_semi").dropDuplicates(keys).select(*columns_of(docs))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
