"""Dimension lookups.

Nothing here forces a broadcast: Spark broadcasts a side whose measured size is
small and shuffles otherwise. Jobs that only need counts
pre-aggregate the fact table on the lookup keys first, so the join sees at
most one row per key combination instead of every fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_columns(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: dict[str, str],
) -> DataFrame:
    """Left-join ``dim`` on ``fact_key == dim_key`` and add ``columns`` (dim name -> new name).

    Facts without a match keep their row with NULLs. ``dim_key`` must be
    unique in ``dim`` or fact rows multiply.
    """
    side = dim.select(F.col(dim_key).alias("_lk"), *[F.col(s).alias(t) for s, t in columns.items()])
    return facts.join(side, facts[fact_key] == side["_lk"], "left").drop("_lk")


def lookup_either_key(
    facts: DataFrame,
    dim: DataFrame,
    fact_keys: tuple[str, str],
    dim_key: str,
    columns: list[str],
) -> DataFrame:
    """One row per dimension row a fact touches through either key.

    Equivalent to ``facts LEFT JOIN dim ON dim_key = a OR dim_key = b``, also
    where ``dim_key`` repeats, but planned as two hash lookups instead of a
    nested-loop join. A fact is looked up once per distinct key; the second
    lookup tells whether a key without a match is the fact's only hope, which
    leaves one row of NULLs.
    """
    a, b = fact_keys
    cols = [dim_key, *[c for c in columns if c != dim_key]]
    visit = lambda key, other, first: F.struct(F.col(key).alias("key"), F.col(other).alias("other"), F.lit(first).alias("first"))
    both = F.array(visit(a, b, True), visit(b, a, False))
    visits = F.when(F.col(a) == F.col(b), F.slice(both, 1, 1)).otherwise(both)
    each = facts.select(*facts.columns, F.explode(visits).alias("_visit"))
    side = dim.select(F.col(dim_key).alias("_key"), F.struct(*cols).alias("_entry"))
    found = each.join(side, F.col("_visit.key") == F.col("_key"), "left")
    elsewhere = dim.select(F.col(dim_key).alias("_other")).where(F.col("_other") == F.col("_visit.other").outer()).exists()
    kept = found.where(F.col("_key").isNotNull() | (F.col("_visit.first") & ~elsewhere))
    return kept.select(*facts.columns, *[F.col("_entry")[c].alias(c) for c in cols])
