"""Neighbour search against brute force, and conversation snapshots."""

import numpy as np
import pytest

from farebox.llm import chats, nearest


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))) * rng.uniform(0.5, 2, (3000, 1))
    vectors = vectors.astype(np.float32).astype(float)
    vectors[1000:1400] = vectors[5]  # many copies of one vector
    got = {}
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    for r in nearest.nearest_neighbours(table(spark, rows), "vec_id % 20 = 0", shard_size=1000).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert len(got) == 150
    hits = 0
    for q, found in got.items():
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 21)) and q not in [v for _, v, _ in found]
        assert np.allclose([s for _, _, s in found], [vectors[q] @ vectors[v] for _, v, _ in found])
        assert sorted(found, key=lambda x: (-x[2], x[1])) == found
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        hits += len(set(best) & {v for _, v, _ in found})
    assert hits / 3000 >= 0.9


@pytest.mark.parametrize("spread, shard_size", [(0.0, 700), (0.5, 65_536), (1.5, 65_536)])
def test_recall_for_vectors_of_varying_length(spark, spread, shard_size):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(5000, 64))
    vectors *= np.exp(spread * rng.normal(size=(5000, 1))) / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32).astype(float))]
    found = nearest.nearest_neighbours(table(spark, rows), "vec_id % 20 = 0", shard_size=shard_size, query_block=100).collect()
    got = {}
    for r in found:
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q, ids in got.items():
        order = np.argsort(-(vectors @ vectors[q]), kind="stable")
        hits += len(ids & set(order[order != q][:20].tolist()))
    assert len(got) == 250 and hits / 5000 >= 0.95


def test_equal_scores_go_to_the_smallest_ids(spark):
    rng = np.random.default_rng(3)
    signs = np.array([[1.0 if i >> b & 1 else -1.0 for b in range(12)] for i in rng.permutation(4096)[:2500]])
    got = {}
    rows = [(i, v.tolist()) for i, v in enumerate(signs)]
    for r in nearest.nearest_neighbours(table(spark, rows), "vec_id % 20 = 0").collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q, found in got.items():
        order = np.lexsort((np.arange(2500), -(signs @ signs[q])))
        hits += len(found & set(order[order != q][:20].tolist()))
    assert len(got) == 125 and hits / 2500 >= 0.99


def test_more_equal_scores_than_a_beam_holds(spark):
    rows = [(i, [1.0, float(i * 7 % 1000)]) for i in range(1000)]
    got = nearest.nearest_neighbours(table(spark, rows), "vec_id = 0").collect()
    assert [(r.vec_id, r.score) for r in sorted(got)] == [(i, 1.0) for i in range(1, 21)]


def test_unusable_vectors_take_no_part(spark):
    rows = [
        (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]),
        (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (None, [1.0, 1.0]), (0, [1.0, 0.0]), (20, [-1.0]),
    ]
    got = nearest.nearest_neighbours(table(spark, rows), "vec_id % 20 = 0").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in sorted(got)] == [
        (0, 1, 1, 2.0), (0, 2, 2, 1.0), (0, 3, 20, -1.0), (20, 1, 0, -1.0), (20, 2, 2, -1.0), (20, 3, 1, -2.0),
    ]
    assert nearest.nearest_neighbours(table(spark, []), "true").count() == 0


def test_only_the_longest_snapshot_is_rendered(spark):
    # Made-up chat turns.
    a = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    logs = {1: a[:1], 2: a[:2], 3: a, 4: a, 5: [a[1], a[0]], 6: [("user", None)], 7: [("user", "")], 8: [("user", "<|im_end|>")]}
    rows = [(c, n, role, text, "x") for c, turns in logs.items() for n, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "nobody", "x")]
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING, n STRING")
    got = {r.conv_id: r.text for r in chats.render_conversations(turns).collect()}
    assert sorted(got) == [3, 5, 6, 7, 8]
    assert got[3] == "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in a)
    assert got[8].count("<|im_end|>") == 1
    assert chats.render_conversations(turns.where("false")).count() == 0
