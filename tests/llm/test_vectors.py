import itertools
import math

import numpy as np
import pytest

from tests.llm.corpus import create_embeddings_df, reference_connected_components
from tests.support import assert_same_rows
from tillwright.llm.pigeonhole import near_duplicate_vectors
from tillwright.llm.vantage_index import VantageIndex
from tillwright.llm.vantage_tree import TreeSearch, VantageTree

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def generate_clustered_vectors(seed, n_vectors, dimensions, noise):
    """Generate vectors with varying norms around 12 centroids. Every fourth vector duplicates the first."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, dimensions))
    vectors = centroids[rng.integers(12, size=n_vectors)] + noise * rng.normal(
        size=(n_vectors, dimensions)
    )
    vectors *= rng.uniform(0.5, 2, (n_vectors, 1))
    vectors[::4] = vectors[0]
    return vectors.astype(np.float32).astype(np.float64)


def brute_force_neighbors(vectors, query_ids, k):
    for query_id in query_ids:
        ranked = sorted(
            (-math.fsum(vector * vectors[query_id]), i)
            for i, vector in enumerate(vectors)
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    "dimensions, sizes",
    [
        (64, {}),
        (20, {"cell_rows": 50}),
        (20, {"cell_rows": 32}),
        (5, {"cell_rows": 16, "block_dimensions": 2}),
    ],
)
def test_near_duplicate_counts_and_components_match_brute_force(
    spark, dimensions, sizes
):
    vectors = generate_clustered_vectors(dimensions, 450, dimensions, noise=0.3)
    labels = np.arange(450) % 3 // 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(450, dtype=bool)
    )
    component_ids = reference_connected_components(
        range(450), np.argwhere(adjacency).tolist()
    )
    embeddings_df = create_embeddings_df(
        spark, zip(range(450), vectors.tolist(), labels.tolist(), strict=True)
    )
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(450)
    ]
    assert_same_rows(
        near_duplicate_vectors(embeddings_df, 0.93, "label", **sizes), expected
    )


def test_threshold_is_inclusive_and_invalid_or_incompatible_rows_are_unmatched(spark):
    unmatched = [
        *((vector, 0) for vector in INVALID_VECTORS * 2),
        ([1, 0], None),
        ([1, 0], None),
        ([1, 0], 1),
        ([1, 0, 0], 0),
    ]
    rows = [(1, [1, 0], 0), (1, [1, 0], 0), (2, [4, 3], 0), (None, [1, 0], 0)]
    rows += [(n, *row) for n, row in enumerate(unmatched, 3)]
    expected = [
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (None, 0, None, True),
    ]
    expected += [(n, 0, n, True) for n in range(3, 3 + len(unmatched))]
    assert_same_rows(
        near_duplicate_vectors(create_embeddings_df(spark, rows), 0.8, "label"),
        expected,
    )


def test_sharded_search_is_exact_at_factor_one_and_has_high_recall_at_factor_two(spark):
    vectors = generate_clustered_vectors(1, 600, 16, noise=0.5)
    df = create_embeddings_df(
        spark, zip(range(600), vectors.tolist(), itertools.repeat(None))
    )
    index = VantageIndex.build(df, shard_values=5000, leaf_rows=8)
    queries_df = df.filter("vec_id % 10 = 0")
    neighbors_df = index.search(queries_df, k=20, exclude_self=True, block_values=700)
    assert_same_rows(
        neighbors_df, brute_force_neighbors(vectors, range(0, 600, 10), k=20)
    )
    assert index.recall(queries_df, k=20, factor=2, exclude_self=True) >= 0.9


def test_triangle_inequality_pruning_increases_with_factor():
    vectors = np.random.default_rng(0).normal(size=(8000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = VantageTree.build(np.arange(8000), vectors, leaf_rows=16)
    exact, approximate = (
        TreeSearch(tree, vectors[:100], None, 5, factor) for factor in (1, 2)
    )
    assert (
        exact.ids.tolist()
        == np.argsort(-vectors[:100] @ vectors.T, axis=1)[:, :5].tolist()
    )
    assert approximate.n_compared < exact.n_compared < 0.1 * 100 * 8000


def test_search_returns_all_candidates_when_fewer_than_k_and_ignores_invalid_rows(
    spark,
):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-2, 1]),
        (3, [-2, 5]),
        (4, [1, 0, 0]),
        (None, [9, 9]),
    ]
    rows += enumerate(INVALID_VECTORS, 5)
    embeddings_df = create_embeddings_df(spark, [(*row, None) for row in rows])
    expected = [
        (1, 1, 2, -2.0),
        (1, 2, 3, -2.0),
        (2, 1, 3, 9.0),
        (2, 2, 1, -2.0),
        (3, 1, 2, 9.0),
        (3, 2, 1, -2.0),
    ]
    assert_same_rows(
        VantageIndex.build(embeddings_df).search(
            embeddings_df, k=20, exclude_self=True
        ),
        expected,
    )


def test_empty_table_has_no_duplicates_or_neighbors(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1, 0], 0)])
    assert near_duplicate_vectors(empty_df).collect() == []
    assert VantageIndex.build(empty_df).search(single_row_df, k=3).collect() == []
    assert VantageIndex.build(single_row_df).search(empty_df, k=3).collect() == []
