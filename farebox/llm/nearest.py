"""Approximate nearest neighbours by largest inner product, on pruned graphs.

Distinct vectors are dealt over shards. Each shard links its vectors of similar
length in a directed graph: a greedy search proposes neighbours for a vector, and pruning
keeps the near ones that no kept neighbour is clearly closer to, so edges point
in diverse directions. A query walks every shard's graphs with a beam,
longest vectors first, until no longer ones could score higher.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.common import padded_matrix, staged
from farebox.sources.tables import read_table

DEGREE = 32
BEAM = 64
RELAX = 1.1
QUERY_BEAM = 128
SEARCH_BLOCK = 512
# The longest vector of a graph is up to so many times as long as its shortest.
BAND = 1.5
# Components in a shard at most.
SHARD_VALUES = 1 << 24
INDEX = (
    "shard int, band int, longest double, keys binary, first_ids binary, vectors binary, links binary, start int"
)
OPEN = 6
# Bound on the error of a single-precision score, as a share of both lengths.
SINGLE_ERROR = 1e-5


def lift(vectors: np.ndarray) -> np.ndarray:
    """Scale to unit maximum length and add one coordinate that makes all lengths equal.

    Among lifted vectors the nearest to a query (lifted with a 0) is the one
    with the largest inner product.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.hstack([vectors, np.sqrt(np.maximum(0.0, squares.max() - squares))[:, None]]).astype(np.float32)


def beam_search(points: np.ndarray, links: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` points nearest to each query that a walk from ``start`` meets, nearest first.

    All queries advance together: each round opens the ``OPEN`` nearest unopened
    points of every beam. ``links`` holds -1 where a point has fewer neighbours. The
    result holds -1 where fewer points were met.
    """
    n, rows = len(queries), np.arange(len(queries))
    ids = np.full((n, beam), -1, np.int32)
    dist = np.full((n, beam), np.inf, np.float32)
    opened = np.ones((n, beam), bool)
    ids[:, 0], opened[:, 0] = start, False
    dist[:, 0] = ((queries - points[start]) ** 2).sum(axis=1)
    # The slot in which a query first met a point, so that no point is kept twice.
    met = np.full((n, len(points)), -1, np.int16)
    met[:, start] = 0
    active = rows
    while len(active):
        waiting = np.where(opened[active], np.inf, dist[active])
        at = np.argpartition(waiting, OPEN - 1, axis=1)[:, :OPEN]
        useful = np.isfinite(np.take_along_axis(waiting, at, axis=1))
        opened[active[:, None], at] = True
        near = np.where(useful[:, :, None], links[ids[active[:, None], at]], -1).reshape(len(active), -1)
        fresh = (near >= 0) & (met[active[:, None], near] < 0)
        who, slot = np.nonzero(fresh)
        met[active[who], near[who, slot]] = slot
        fresh[who, slot] = met[active[who], near[who, slot]] == slot
        who, slot = np.nonzero(fresh)
        d = np.full(near.shape, np.inf, np.float32)
        gap = points[near[who, slot]] - queries[active[who]]
        d[who, slot] = np.einsum("ij,ij->i", gap, gap)
        all_ids = np.hstack([ids[active], np.where(fresh, near, -1)])
        all_dist = np.hstack([dist[active], d])
        all_opened = np.hstack([opened[active], ~fresh])
        best = np.argpartition(all_dist, beam - 1, axis=1)[:, :beam]
        ids[active], dist[active], opened[active] = (
            np.take_along_axis(x, best, axis=1) for x in (all_ids, all_dist, all_opened)
        )
        active = active[~opened[active].all(axis=1)]
    return np.take_along_axis(ids, np.argsort(dist, axis=1, kind="stable"), axis=1)


def prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours for each point of ``own`` out of its row of candidates.

    The nearest candidate is kept, and those that lie clearly nearer to it than
    to the point (by the factor ``RELAX``) are left out; then the next. Free
    places go to the nearest left out, so that few points lack a way in.
    """
    valid = (candidates >= 0) & (candidates != own[:, None])
    vectors = points[candidates]
    dist = ((vectors - points[own][:, None]) ** 2).sum(axis=2)
    squares = np.einsum("ijk,ijk->ij", vectors, vectors)
    between = squares[:, :, None] + squares[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
    rows = np.arange(len(own))
    order = np.where(valid, dist, np.inf)
    for _ in range(DEGREE):
        left = np.where(valid, dist, np.inf)
        at = left.argmin(axis=1)
        some = np.isfinite(left[rows, at])
        if not some.any():
            break
        order[rows[some], at[some]] = -1.0
        valid &= RELAX * RELAX * between[rows, at] > dist
        valid[rows, at] = False
    best = np.argsort(order, axis=1, kind="stable")[:, :DEGREE]
    kept = np.full((len(own), DEGREE), -1, np.int32)
    found = np.where(np.isfinite(np.take_along_axis(order, best, axis=1)), np.take_along_axis(candidates, best, axis=1), -1)
    kept[:, : found.shape[1]] = found
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Neighbour lists and the entry point, inserting points in growing batches."""
    n = len(points)
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    links = np.full((n, DEGREE), -1, np.int32)
    order = np.random.default_rng(0).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < n:
        batch = order[done : done + min(max(done, 1), SEARCH_BLOCK)]
        met = beam_search(points, links, start, points[batch], BEAM)
        links[batch] = prune(points, batch, met)
        # Link back; a list that overflows is pruned together with its newcomers.
        source = np.repeat(batch, DEGREE)
        target = links[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        incoming = np.full((len(nodes), min(int(counts.max()), 2 * BEAM)), -1, np.int32)
        place = np.arange(len(target)) - np.repeat(first, counts)
        fits = place < incoming.shape[1]
        incoming[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        links[nodes] = prune(points, nodes, np.hstack([links[nodes], incoming]))
        done += len(batch)
    return links, start


def best_of(asked: np.ndarray, columns: np.ndarray, hits: np.ndarray, place: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of each query's ``hits`` and their scores in double precision.

    ``columns`` holds the vectors by component, and -1 in ``hits`` is no vector.
    Equal scores go by ``place``.
    """
    scores = np.zeros((len(asked), hits.shape[1]))
    for own, column in zip(asked.T, columns):
        scores += own[:, None] * column[hits]
    scores[np.broadcast_to(hits < 0, scores.shape)] = -np.inf
    hits = np.broadcast_to(hits, scores.shape)
    best = np.lexsort((place[hits], -scores), axis=1)[:, :k]
    return np.take_along_axis(hits, best, axis=1), np.take_along_axis(scores, best, axis=1)


def index_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """The graphs of one shard, a row for each band of similar lengths, longest first."""
    vectors = padded_matrix(shard["v"], int(shard["v"].map(len).max()))
    scale = np.abs(vectors).max()
    lengths = np.sqrt(((vectors / scale) ** 2).sum(axis=1))
    order, bands = np.argsort(-lengths, kind="stable"), []
    while len(order):
        inside = int(np.searchsorted(-lengths[order], -lengths[order[0]] / BAND, "right"))
        own, order = order[:inside], order[inside:]
        part = vectors[own]
        links, start = build_graph(lift(part / np.abs(part).max()))
        packed = [np.ascontiguousarray(x).tobytes() for x in (shard["key"].to_numpy()[own], shard["first_id"].to_numpy()[own], part, links)]
        bands.append((shard["shard"].iloc[0], len(bands), float(lengths[own[0]] * scale), *packed, start))
    return pd.DataFrame(bands, columns=["shard", "band", "longest", "keys", "first_ids", "vectors", "links", "start"])


def search_band(band: pd.Series, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, first ids and scores of the ``k`` best vectors of a band for each query; -inf where there are fewer."""
    keys, first_ids = np.frombuffer(band["keys"], np.int64), np.frombuffer(band["first_ids"], np.int64)
    vectors = np.frombuffer(band["vectors"]).reshape(len(keys), -1)
    links = np.frombuffer(band["links"], np.int32).reshape(len(keys), -1)
    q = np.zeros((len(asked), vectors.shape[1]))
    q[:, : asked.shape[1]] = asked[:, : vectors.shape[1]]  # components that one side lacks are zeros
    points = lift(vectors / np.abs(vectors).max())
    columns = np.ascontiguousarray(vectors.T)
    # A query's length does not change the order; take the points' own length.
    unit = q / np.maximum(np.abs(q).max(axis=1, keepdims=True), 1e-300)
    unit /= np.maximum(np.sqrt((unit**2).sum(axis=1, keepdims=True)), 1e-300)
    reach = float(np.sqrt((points[0] ** 2).sum()))
    lifted = np.hstack([unit * reach, np.zeros((len(q), 1))]).astype(np.float32)
    met = beam_search(points, links, int(band["start"]), lifted, max(QUERY_BEAM, 2 * k))
    near, score = best_of(q, columns, met, first_ids, k)
    # Where the beam's last place scores like place k, equals may have found no
    # room in the beam: such a query is compared with the whole band.
    last = (q * vectors[met[:, -1]]).sum(axis=1)
    margin = SINGLE_ERROR * band["longest"] * np.sqrt((q**2).sum(axis=1))
    crowded = np.flatnonzero((met[:, -1] >= 0) & (score[:, -1] - last <= margin))
    for i in range(0, len(crowded), BEAM):
        some = crowded[i : i + BEAM]
        near[some], score[some] = best_of(q[some], columns, np.arange(len(vectors))[None, :], first_ids, k)
    return keys[near], first_ids[near], np.where(near >= 0, score, -np.inf)


def search_shard(bands: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of a shard for each query: query_key, vector_key, score.

    Bands come longest first; one whose longest vector cannot reach a query's
    place ``k`` is skipped for it.
    """
    found = [pd.DataFrame({"query_key": np.zeros(0, np.int64), "vector_key": np.zeros(0, np.int64), "score": np.zeros(0)})]
    bands = bands.sort_values("band")
    for at in range(0, len(queries) if len(bands) else 0, SEARCH_BLOCK):
        part = queries.iloc[at : at + SEARCH_BLOCK]
        asked = padded_matrix(part["v"], int(part["v"].map(len).max()))
        lengths = np.sqrt((asked**2).sum(axis=1)) * (1 + SINGLE_ERROR)
        keys, first_ids = np.zeros((2, len(part), k), np.int64)
        scores = np.full((len(part), k), -np.inf)
        for _, band in bands.iterrows():
            open_ = np.flatnonzero(~(lengths * band["longest"] < scores[:, -1]))
            if not len(open_):
                break
            new = search_band(band, asked[open_], k)
            both = [np.hstack([old[open_], add]) for old, add in zip((keys, first_ids, scores), new)]
            best = np.lexsort((both[1], -both[2]), axis=1)[:, :k]
            keys[open_], first_ids[open_], scores[open_] = (np.take_along_axis(x, best, axis=1) for x in both)
        row, slot = np.nonzero(np.isfinite(scores))
        found.append(
            pd.DataFrame({"query_key": part["key"].to_numpy()[row], "vector_key": keys[row, slot], "score": scores[row, slot]})
        )
    return pd.concat(found)


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 20, shard_size: int = 65_536, query_block: int = 50_000
) -> DataFrame:
    """The ``k`` largest inner products found for every query, itself excluded.

    ``vectors`` has vec_id and embedding; ``is_query`` is an SQL condition that
    picks the queries. Returns query_id, rank (from 1), vec_id and score in
    double precision; ties go to the smaller vec_id. NULL and zero vectors, and
    those with NULL or non-finite components, take no part; shorter vectors
    count as padded with zeros. Equal vectors are indexed and searched once, so
    copies cost nothing, and each stands for its ``k`` + 1 smallest ids, which
    is all that a result can hold.

    A shard has ``shard_size`` vectors at most, fewer if they are long, so that
    it fits a task's memory. Every query visits every shard. Up to eight shards
    are made of smaller tables, to give all executors work.
    """
    clean = (
        vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
        .select("vec_id", F.expr(is_query).alias("asks"), F.col("embedding").cast("array<double>").alias("v"))
        .where(
            F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("v", lambda x: x != 0)
        )
        # Adding 0 turns -0.0 into 0.0, so that equal vectors are equal bytes.
        .withColumn("v", F.transform("v", lambda x: x + F.lit(0.0)))
        .withColumn("key", F.xxhash64("v"))
    )
    rows = staged(clean.dropDuplicates(["vec_id", "key"]), "vectors")
    distinct = staged(
        rows.groupBy("key").agg(F.first("v").alias("v"), F.max("asks").alias("asks"), F.min("vec_id").alias("first_id")),
        "distinct_vectors",
    )
    total, asked, width = distinct.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    shard_size = max(1, min(shard_size, SHARD_VALUES // (width or 1)))
    shards, blocks = max(1, min(8, total // 512), -(-total // shard_size)), max(1, -(-asked // query_block))
    dealt = distinct.withColumn("shard", F.pmod(F.col("key"), F.lit(shards)).cast("int"))
    graphs = staged(dealt.groupBy("shard").applyInPandas(index_shard, INDEX), "neighbour_graphs")
    block = F.pmod(F.shiftrightunsigned("key", 20), F.lit(blocks)).cast("int")
    index = graphs.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = distinct.where("asks").select(
        "key", "v", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), block.alias("block")
    )
    hits = (
        index.groupBy("shard", "block")
        .cogroup(queries.groupBy("shard", "block"))
        .applyInPandas(lambda bands, part: search_shard(bands, part, k + 1), "query_key bigint, vector_key bigint, score double")
    )
    in_vector = Window.partitionBy("key").orderBy("vec_id")
    members = staged(
        rows.select("key", "vec_id")
        .withColumn("n", F.row_number().over(in_vector))
        .where(F.col("n") <= k + 1)
        .select("key", "vec_id"),
        "vector_members",
    )
    of_query = Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id")
    best = (
        hits.join(members, F.col("vector_key") == F.col("key"))
        .withColumn("n", F.row_number().over(of_query))
        .where(F.col("n") <= k + 1)
        .groupBy("query_key")
        .agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found"))
    )
    best = staged(best, "neighbours")
    answers = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("key").alias("query_key")).join(best, "query_key")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth id."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")
