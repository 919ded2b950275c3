from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from shoptrail.llm.neighbours import NeighbourIndex
from shoptrail.operators.frames import create_local_df
from tests.llm.support import with_conflicting_columns


def embeddings(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, embedding array<float>")


def group_by_query(results_df):
    neighbours = defaultdict(list)
    for row in sorted(results_df.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def compute_recall(neighbours, vectors, k):
    hits = 0
    for query_id, top_k in neighbours.items():
        scores = vectors @ vectors[query_id]
        assert len(top_k) == k and top_k == sorted(
            top_k, key=lambda pair: (-pair[1], pair[0])
        )
        assert [score for _, score in top_k] == pytest.approx(
            [scores[i] for i, _ in top_k], 1e-12
        )
        scores[query_id] = -np.inf
        hits += len({i for i, _ in top_k} & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / k / len(neighbours)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)) == pytest.approx(np.array(signs) / 4)


def test_probes_cover_all_buckets_in_consistent_order():
    hasher = CrossPolytopeHash(dimensions=40, buckets=600, tables=2, seed=0)
    vectors = np.random.default_rng(0).normal(size=(30, 40))
    all_probes = hasher.probes(vectors, hasher.buckets)
    assert hasher.buckets == 1024
    assert (np.sort(all_probes.reshape(30, -1)) == np.arange(2048)).all()
    for count in (1, 7):
        assert (hasher.probes(1e200 * vectors, count) == all_probes[:, :, :count]).all()


def test_recall_on_sample_data(spark, large_sample):
    rows = sorted(queries.read_table(spark, large_sample.path, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    neighbours = group_by_query(queries.nearest_neighbours(spark, large_sample.path))
    assert list(neighbours) == list(range(0, len(rows), 20))
    assert compute_recall(neighbours, vectors, 20) >= 0.95


def test_measured_recall_with_varying_norms_and_skewed_bucket(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 6)) * rng.lognormal(size=(3000, 1))
    vectors[::2] = 3 + rng.normal(size=(1500, 6)) / 1000
    vectors = vectors.astype(np.float32).astype(float)
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = NeighbourIndex.build(df, bucket_rows=20)
    query_df = df.where("vec_id % 15 = 0")
    results_df = index.search(query_df, k=10)
    recall = compute_recall(group_by_query(results_df), vectors, 10)
    assert recall >= 0.95 and index.measure_recall(
        query_df, results_df, k=10
    ) == pytest.approx(recall)


def test_returns_k_neighbours_with_insufficient_probes(spark):
    vectors = (
        np.random.default_rng(0).normal(size=(60, 16)).astype(np.float32).astype(float)
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours = group_by_query(
        NeighbourIndex.build(df, tables=1).search(df, k=8, probes=2)
    )
    assert len(neighbours) == 60 and compute_recall(neighbours, vectors, 8) > 0


def test_duplicate_vectors_are_ranked_by_id(spark):
    df = embeddings(spark, [(vec_id, [1, 2]) for vec_id in range(3000)])
    neighbours = group_by_query(
        NeighbourIndex.build(df).search(df.where("vec_id % 1000 = 1"), k=3)
    )
    neighbour_ids = {
        query_id: [vec_id for vec_id, _ in pairs]
        for query_id, pairs in neighbours.items()
    }
    assert neighbour_ids == {1: [0, 2, 3], 1001: [0, 1, 2], 2001: [0, 1, 2]}


def test_handles_invalid_vectors_ties_and_small_tables(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (4, [2]),
        (3, [0, 1]),
        (2, [-1, 0]),
        (None, [9, 9]),
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, 5)]), "vector", "score"
    )
    index = NeighbourIndex.build(df)
    neighbours = group_by_query(index.search(df))
    assert list(neighbours) == [1, 2, 3, 4] and neighbours[1] == [
        (3, 2.0),
        (4, 2.0),
        (2, -1.0),
    ]
    assert index.search(df.limit(0)).collect() == []
    assert NeighbourIndex.build(df.limit(0)).search(df).collect() == []
