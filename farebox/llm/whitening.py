"""Whiten embeddings: rotate them to uncorrelated components of unit variance.

Vectors are whole numbers (``quantise``), so sums and deviations are exact. The
scatter of the centred vectors is summed over tasks. Only this square matrix,
whose size is that of a vector squared, reaches the driver. There a Cholesky
factor with pivots is rotated by Jacobi's method until its columns are
orthogonal; their norms and directions are the variances and the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import padded_matrix, staged

EPSILON = float(np.finfo(float).eps)
# Whole numbers up to this size are exact as doubles.
LARGEST = 2**52


def quantise(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``(vec_id, x array<bigint>)``: components times ``scale``, rounded down.

    Rows with a NULL vector or component, or one that is not finite, are left
    out. Larger numbers than ``LARGEST`` count as that.
    """
    usable = vectors.where("embedding IS NOT NULL").where(
        F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    )
    limit = F.lit(float(LARGEST))
    whole = F.transform("embedding", lambda c: F.floor(F.greatest(-limit, F.least(limit, c.cast("double") * scale))))
    return usable.select("vec_id", whole.alias("x"))


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with L times its transpose = ``scatter``, triangular in the order of the pivots, one column per rank."""
    left = scatter.diagonal().copy()
    factor, done = np.zeros_like(scatter), np.zeros(len(scatter), bool)
    least = left.max(initial=0) * len(scatter) * EPSILON
    for k in range(len(scatter)):
        at = int(np.where(done, -1, left).argmax())
        if left[at] <= least:
            return factor[:, :k]
        column = (scatter[:, at] - factor[:, :k] @ factor[at, :k]) / np.sqrt(left[at])
        factor[:, k] = np.where(done, 0, column)
        done[at] = True
        left -= factor[:, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal, longest first.

    Each round rotates disjoint pairs at once; a sweep of rounds meets every pair.
    """
    rank = factor.shape[1]
    turned = np.hstack([factor, np.zeros((len(factor), rank % 2))])
    half, order = turned.shape[1] // 2, np.arange(turned.shape[1])
    for _ in range(60):
        moved = False
        for _ in range(len(order) - 1):
            i, j = order[:half], order[half:][::-1]
            a, b = turned[:, i], turned[:, j]
            aa, bb, ab = (np.einsum("ij,ij->j", x, y) for x, y in ((a, a), (b, b), (a, b)))
            slanted = np.abs(ab) > 4 * EPSILON * np.sqrt(aa * bb)
            moved |= bool(slanted.any())
            ratio = (bb - aa) / np.where(slanted, 2 * ab, 1)
            tangent = np.where(slanted, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            turned[:, i], turned[:, j] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order[1:] = np.roll(order[1:], 1)
        if not moved:
            break
    turned = turned[:, np.argsort(-(turned**2).sum(axis=0), kind="stable")]
    return turned[:, :rank]


def centring(n: int, sums: list[int]) -> Callable[[pa.Array], np.ndarray]:
    """A function from vectors x to the exact whole numbers n * x - sums."""
    total = np.array(sums, object)
    small = max(map(abs, sums), default=0) < 2**62

    def deviations(x: pa.Array) -> np.ndarray:
        vectors = padded_matrix(x.to_pandas(), len(total)).astype(np.int64)
        # Python's integers, where 64 bits do not hold the products.
        kind = np.int64 if small and int(np.abs(vectors).max(initial=0)) * n < 2**62 else object
        return n * vectors.astype(kind) - total.astype(kind)

    return deviations


def summed_products(fit: DataFrame, values: Callable[[pa.Array], np.ndarray], width: int) -> np.ndarray:
    """The sum over ``fit`` of each vector of ``values(x)`` times itself, a ``width`` by ``width`` matrix."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            v = values(batch.column(0))
            total += v.T @ v
        yield pa.RecordBatch.from_arrays([pa.array(range(width**2), pa.int64()), pa.array(total.ravel())], ["at", "part"])

    parts = fit.select("x").mapInArrow(products, "at bigint, part double")
    matrix = np.zeros(width**2)
    for at, value in parts.groupBy("at").agg(F.sum("part")).collect():
        matrix[at] = value
    return matrix.reshape(width, width)


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """The first ``components`` whitened components of every row of ``vectors`` (vec_id, x array<bigint>).

    Mean and covariance are those of the distinct vectors, so copies have no
    weight. Returns a row per vector and component: vec_id, component (from 1, by
    falling variance), n (distinct vectors), deviation (the exact sum of squares
    of n * x - sums; NULL beyond a long), whitened, explained (share of the total
    variance) and identity_error (how far the covariance of the whitened distinct
    vectors is from the identity at most). Directions without variance have no
    component, so fewer come back where vectors span fewer, and none where all
    are equal. Shorter vectors count as padded with zeros.
    """
    rows = staged(vectors.select("vec_id", "x"), "whole_vectors")
    fit = staged(rows.select("x").distinct(), "distinct_whole_vectors")
    n = fit.count()
    places = fit.select(F.posexplode("x").alias("place", "value")).groupBy("place")
    sums = [int(r.total) for r in places.agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()]
    deviations = centring(max(n, 1), sums)

    def centred(x: pa.Array) -> np.ndarray:
        return (deviations(x) / n).astype(float)

    scatter = summed_products(fit, centred, len(sums))
    turned = orthogonal_columns(pivoted_cholesky(scatter))[:, :components]
    lengths = np.sqrt((turned**2).sum(axis=0))
    # Projects on the unit component and divides by its standard deviation.
    weights = turned / lengths**2 * np.sqrt(n)
    explained = (lengths**2 / max(scatter.trace(), EPSILON)).tolist()
    covariance = summed_products(fit, lambda x: centred(x) @ weights, len(lengths)) / max(n, 1)
    error = float(np.abs(covariance - np.eye(len(lengths))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = deviations(batch.column(1))
            if np.abs(off).max(initial=0) >= 2**31 / max(1, len(sums)) ** 0.5:
                off = off.astype(object)
            squares = [int(s) if s < 2**63 else None for s in (off * off).sum(axis=1)]
            white = (off / n).astype(float) @ weights
            columns = [batch.column(0), pa.array(squares, pa.int64()), pa.array(list(white), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "white"])

    each = rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, "vec_id bigint, deviation bigint, white array<double>")
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return each.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
