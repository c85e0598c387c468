"""Tests for nearest-neighbour search and near-duplicate detection against brute-force pairwise distances."""

import numpy as np
import pytest

from retailspark.llm import queries
from retailspark.llm.neighbours import ForestSearchConfig, nearest_neighbours
from retailspark.llm.projection_forest import build_projection_forest
from retailspark.llm.vector_dedup import PStableLSHConfig, find_near_duplicate_vectors
from retailspark.llm.vectors import l2_normalize_rows
from tests.llm.support import (
    make_embeddings_df,
    reference_connected_components,
    write_tables,
)
from tests.support import spark_to_pandas

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def make_gaussian_vectors(n_rows, dimensions, seed=0):
    return np.random.default_rng(seed).normal(size=(n_rows, dimensions))


def round_to_float32(points):
    return points.astype(np.float32).astype(np.float64)


def brute_force_deduplicate(points, labels):
    normalized = l2_normalize_rows(points)
    labels = np.array(labels, float)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_nearest_leaves_yields_each_leaf_once_starting_with_containing_leaves():
    points = make_gaussian_vectors(512, 8)
    forest = build_projection_forest(points, n_trees=3, depth=4, seed=0)
    leaves = list(forest.nearest_leaves(points[0]))
    assert sorted(leaves) == list(range(48)) and leaves[:3] == list(
        forest.leaves_of(points)[0]
    )
    assert set(np.bincount(forest.leaves_of(points).ravel())) == {32}


def test_recall_on_random_gaussian_vectors(spark, tmp_path):
    points = round_to_float32(make_gaussian_vectors(12_000, 48))
    data_dir = write_tables(
        tmp_path, embeddings=make_embeddings_df(spark, points.tolist())
    )
    actual = spark_to_pandas(
        queries.embedding_neighbours(spark, data_dir), "query_id", "rank"
    )
    assert list(actual.query_id) == list(np.repeat(range(0, 12_000, 100), 10))
    true_positives = 0
    for query_id, hits in actual.groupby("query_id"):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        np.testing.assert_allclose(hits.score, distances[hits.vec_id], rtol=1e-12)
        assert (
            list(hits["rank"]) == list(range(1, 11))
            and hits.score.is_monotonic_increasing
            and hits.vec_id.is_unique
        )
        true_positives += hits.vec_id.isin(distances.argsort()[1:11]).sum()
    assert 0.95 <= true_positives / len(actual) < 1


def test_large_group_of_identical_vectors_is_split_and_ties_break_by_lowest_id(spark):
    points = make_gaussian_vectors(900, 4)
    points[::3] = 1.0
    df = make_embeddings_df(spark, points.tolist())
    actual = nearest_neighbours(
        df,
        df.where("vec_id % 3 = 0"),
        2,
        ForestSearchConfig(3, leaf_size=32, block_rows=100),
    )
    expected = [
        (query_id, *hit, 0.0)
        for query_id in range(0, 900, 3)
        for hit in zip((1, 2), sorted({0, 3, 6} - {query_id}))
    ]
    assert sorted(map(tuple, actual.collect())) == expected


def test_nearest_neighbours_handles_small_input_with_invalid_and_duplicate_vectors(
    spark,
):
    vectors = [
        [3.0, 4.0],
        [3.0, 4.0],
        [3.0, 0.0],
        [0.0, 4.0],
        [1.0, 1.0],
        [1.0],
        [3.0],
        [1.0, 2.0, 3.0],
        *INVALID_VECTORS,
    ]
    df = make_embeddings_df(spark, vectors, ids=[0, 0, 1, 2, None, *range(3, 12)])
    actual = sorted(
        map(
            tuple, nearest_neighbours(df, df.where("vec_id NOT IN (1, 2, 4)")).collect()
        )
    )
    assert actual == [(0, 1, 2, 3.0), (0, 2, 1, 4.0), (3, 1, 4, 2.0)]


def test_lsh_buckets_collide_at_threshold_and_rarely_for_orthogonal_vectors():
    lsh = PStableLSHConfig()
    base = l2_normalize_rows(make_gaussian_vectors(2000, 64))
    orthogonal = make_gaussian_vectors(2000, 64, seed=1)
    orthogonal = l2_normalize_rows(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    collisions = lsh.buckets(base) == lsh.buckets(
        0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal
    )
    assert collisions.any(axis=1).all() and collisions.mean() == pytest.approx(
        0.176, abs=0.01
    )
    assert (lsh.buckets(base) == lsh.buckets(orthogonal)).sum() < 5


def test_near_duplicate_query_matches_brute_force_within_labels(spark, tmp_path):
    centres = make_gaussian_vectors(30, 16)
    angles = np.arange(15) * 0.15
    arc = np.outer(np.cos(angles), np.eye(16)[0]) + np.outer(
        np.sin(angles), np.eye(16)[1]
    )
    perturbed = centres.repeat(8, axis=0) + 0.13 * make_gaussian_vectors(240, 16, 1)
    points = round_to_float32(
        np.vstack([perturbed, centres, centres, 5 * centres, arc])
    )
    labels = [None if vec_id % 11 == 0 else vec_id % 2 for vec_id in range(330)] + [
        0
    ] * 15
    df = make_embeddings_df(
        spark, points.tolist() + INVALID_VECTORS * 2, labels + [0] * 12
    )
    data_dir = write_tables(tmp_path, embeddings=df)
    actual = sorted(
        map(tuple, queries.near_duplicate_embeddings(spark, data_dir).collect())
    )
    assert actual == brute_force_deduplicate(points, labels) + [
        (vec_id, 0, vec_id, True) for vec_id in range(345, 357)
    ]


def test_multi_block_group_counts_are_exact_and_ignore_duplicate_rows(spark):
    noise_scales = np.linspace(0, 0.25, 150)[:, None]
    points = round_to_float32(1 + noise_scales * make_gaussian_vectors(150, 16))
    df = make_embeddings_df(
        spark, [*points.tolist(), *points[:2].tolist()], ids=[*range(150), 0, None]
    )
    actual = find_near_duplicate_vectors(
        df, PStableLSHConfig(block_vectors=16)
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_deduplicate(points, [0] * 150)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [[1.0]])
    assert (
        nearest_neighbours(empty_df, single_row_df).collect()
        == nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )
    assert find_near_duplicate_vectors(empty_df).collect() == []
