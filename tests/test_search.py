"""Tests for vector search and clustering against brute-force NumPy results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_same_rows, run_sql, write_tables
from tillwright.errors import JobError
from tillwright.operators.kmeans import fit_kmeans
from tillwright.operators.neighbor_graph import build_neighbor_graph
from tillwright.operators.neighbors import find_exact_neighbors
from tillwright.operators.vector_index import VectorIndex
from tillwright.plans.search.clusters import (
    assign_to_stored_clusters,
    product_vector_clusters,
)
from tillwright.plans.search.neighbors import (
    nearest_products_approx,
    nearest_products_exact,
    similar_products_approx,
)
from tillwright.sources.tables import read_vectors


def load_unit_vectors(data_dir, table):
    rows = run_sql(
        data_dir,
        f"SELECT #1, embedding FROM {table} WHERE len(embedding) = 64 ORDER BY 1",
    )
    valid_vectors = {
        key: v
        for key, v in rows
        if all(x is not None and math.isfinite(x) for x in v) and any(v)
    }
    matrix = np.array(list(valid_vectors.values())).reshape(-1, 64)
    return list(valid_vectors), matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def write_vectors(data_dir, product_vectors, query_vectors=()):
    return write_tables(
        data_dir,
        products=[
            {"product_id": n, "embedding": list(vector)}
            for n, vector in enumerate(product_vectors)
        ],
        search_vectors=[
            {"query_id": n, "embedding": list(vector)}
            for n, vector in enumerate(query_vectors)
        ],
    )


def validate_and_compute_recall(result_df, data_dir, query_table, k):
    """Validate the ranks and similarities of an approximate search result and return its recall@k."""
    query_ids, queries = load_unit_vectors(data_dir, query_table)
    item_ids, items = load_unit_vectors(data_dir, "products")
    matches_by_query = defaultdict(list)
    for query_id, *match in sorted(result_df.collect()):
        matches_by_query[query_id].append(match)
    hits = [True]
    for query_id, cosines in zip(query_ids, queries @ items.T, strict=True):
        exact_scores = dict(zip(item_ids, cosines.tolist(), strict=True))
        if query_table == "products":
            del exact_scores[query_id]
        matches, top_k_scores = (
            matches_by_query.pop(query_id, []),
            sorted(exact_scores.values())[-k:],
        )
        assert [rank for rank, _, _ in matches] == list(range(1, len(top_k_scores) + 1))
        assert matches == sorted(matches, key=lambda match: (-match[2], match[1]))
        assert len({item for _, item, _ in matches}) == len(matches)
        assert all(
            abs(similarity - exact_scores[item]) < 1e-5
            for _, item, similarity in matches
        )
        hits += [exact_scores[item] >= top_k_scores[0] - 1e-5 for _, item, _ in matches]
    assert not matches_by_query
    return np.mean(hits)


@pytest.fixture(
    params=["sf0.1", "awkward", "empty", "shapeless", "copies", "three", "one"]
)
def catalogue(request, data_dirs, tmp_path):
    noise = np.random.default_rng(3).normal(size=(900, 64))
    with_duplicates = [
        *noise[:300],
        *[noise[0]] * 300,
        *(noise[1] + 1e-4 * noise[300:600]),
    ]
    synthetic_datasets = {
        "shapeless": noise[:800],
        "copies": with_duplicates,
        "three": noise[:3],
        "one": noise[:1],
    }
    if request.param in synthetic_datasets:
        return write_vectors(
            tmp_path, synthetic_datasets[request.param], [*noise[:2], *noise[840:]]
        )
    return data_dirs[request.param]


@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
def test_exact_search_matches_brute_force(spark, data_dirs, tables):
    query_ids, queries = load_unit_vectors(data_dirs[tables], "search_vectors")
    item_ids, items = load_unit_vectors(data_dirs[tables], "products")
    expected = [
        (query_id, rank, item, -neg_cosine)
        for query_id, cosines in zip(
            query_ids, (queries @ items.T).round(6), strict=True
        )
        for rank, (neg_cosine, item) in enumerate(
            sorted(zip((-cosines).tolist(), item_ids, strict=True))[:10], start=1
        )
    ]
    assert_same_rows(nearest_products_exact(spark, data_dirs[tables]), expected)


def test_tiled_search_matches_broadcast_search(spark, data_dirs):
    queries_df = read_vectors(spark, data_dirs["awkward"], "search_vectors", "query_id")
    products_df = read_vectors(spark, data_dirs["awkward"], "products", "product_id")
    tiled_df = find_exact_neighbors(
        queries_df, products_df, 10, max_broadcast=5, tile_rows=7
    )
    assert_same_rows(
        tiled_df, find_exact_neighbors(queries_df, products_df, 10).collect()
    )


def test_indexed_search_reaches_90_percent_recall(spark, catalogue):
    assert (
        validate_and_compute_recall(
            nearest_products_approx(spark, catalogue), catalogue, "search_vectors", 10
        )
        >= 0.9
    )


def test_similar_products_reaches_80_percent_recall(spark, catalogue):
    assert (
        validate_and_compute_recall(
            similar_products_approx(spark, catalogue), catalogue, "products", 5
        )
        >= 0.8
    )


def test_similar_products_reaches_90_percent_recall_on_small_unclustered_catalogue(
    spark, tmp_path
):
    data_dir = write_vectors(tmp_path, np.random.default_rng(7).normal(size=(380, 64)))
    assert (
        validate_and_compute_recall(
            similar_products_approx(spark, data_dir), data_dir, "products", 5
        )
        >= 0.9
    )


def test_fraction_of_pairs_compared_decreases_as_unclustered_catalogue_grows(
    spark, store, tmp_path
):
    compared_fractions = []
    for n_products in (2500, 20_000):
        vectors = np.random.default_rng(7).normal(size=(n_products, 64))
        data_dir = write_vectors(tmp_path / str(n_products), vectors)
        products_df = read_vectors(spark, data_dir, "products", "product_id")
        index = VectorIndex.build(store, products_df, 5)
        neighbors = (
            build_neighbor_graph(index, products_df, 5, recall=0.8)
            .toArrow()
            .sort_by("query_id")
        )
        unit_vectors = (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        ).astype(np.float32)
        kth_scores = np.concatenate(
            [
                np.partition(chunk @ unit_vectors.T, -6)[:, [-6]]
                for chunk in np.array_split(unit_vectors, 40)
            ]
        )
        assert (
            neighbors["similarity"].to_numpy().reshape(-1, 5) >= kth_scores - 1e-5
        ).mean() >= 0.8
        compared_fractions.append(index.n_compared.value / n_products**2)
    assert compared_fractions[1] < 0.8 * compared_fractions[0] < 0.5


def test_full_recall_returns_exact_neighbors_across_shards(spark, data_dirs, store):
    products_df = read_vectors(spark, data_dirs["sf0.01"], "products", "product_id")
    neighbors_df = build_neighbor_graph(
        VectorIndex.build(store, products_df, 5, shard_rows=40),
        products_df,
        5,
        recall=1.0,
    )
    assert (
        validate_and_compute_recall(neighbors_df, data_dirs["sf0.01"], "products", 5)
        == 1
    )


def test_persisted_index_serves_later_queries_from_subset_of_cells(
    spark, data_dirs, store, tmp_path
):
    expected = nearest_products_approx(
        spark, data_dirs["sf0.1"], str(store.root)
    ).collect()
    queries_df = read_vectors(spark, data_dirs["sf0.1"], "search_vectors", "query_id")
    rows = [
        {"query_id": query_id, "embedding": vector}
        for query_id, vector in queries_df.collect()
    ]
    queries_only_dir = write_tables(tmp_path / "later", search_vectors=rows)
    assert_same_rows(
        nearest_products_approx(
            spark, queries_only_dir, str(store.root), reuse_index=True
        ),
        expected,
    )

    index = VectorIndex(store)
    shallow_probe_df = index.probe(queries_df, 10, depth=4)
    assert (
        index.cells.count() > 3 * 4
        and validate_and_compute_recall(
            shallow_probe_df, data_dirs["sf0.1"], "search_vectors", 10
        )
        >= 0.9
    )
    assert_same_rows(
        index.probe(queries_df, 10, depth=4, tile_rows=5), shallow_probe_df.collect()
    )
    with pytest.raises(ValueError, match="at most 10"):
        index.search(queries_df, 11, agreement=0.9)


@pytest.mark.parametrize("originals", ["sample", "shapeless"])
def test_search_reaches_90_percent_recall_with_near_duplicate_products(
    spark, data_dirs, tmp_path, originals
):
    rng = np.random.default_rng(5)
    products = rng.normal(size=(400, 64)) / 8
    queries = rng.normal(size=(95, 64))
    if originals == "sample":
        products, queries = (
            load_unit_vectors(data_dirs["sf0.01"], name)[1]
            for name in ("products", "search_vectors")
        )
    data_dir = write_vectors(
        tmp_path, rng.normal(products.repeat(12, axis=0), 0.002), queries
    )
    assert (
        validate_and_compute_recall(
            nearest_products_approx(spark, data_dir), data_dir, "search_vectors", 10
        )
        >= 0.9
    )


def test_easy_queries_do_not_cause_early_stopping_for_hard_queries(spark, tmp_path):
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(30, 64))
    unclustered = rng.normal(size=(6075, 64))
    products = [*rng.normal(centroids.repeat(12, axis=0), 0.01), *unclustered[75:]]
    data_dir = write_vectors(
        tmp_path, products, [*centroids.repeat(10, axis=0), *unclustered[:75]]
    )
    assert (
        validate_and_compute_recall(
            nearest_products_approx(spark, data_dir), data_dir, "search_vectors", 10
        )
        >= 0.9
    )


def test_probing_all_shards_of_all_cells_is_exact(spark, data_dirs, store):
    queries_df = read_vectors(spark, data_dirs["awkward"], "search_vectors", "query_id")
    products_df = read_vectors(spark, data_dirs["awkward"], "products", "product_id")
    neighbors_df = VectorIndex.build(store, products_df, 10, shard_rows=9).search(
        queries_df, 10, agreement=1.0
    )
    assert_same_rows(
        neighbors_df, find_exact_neighbors(queries_df, products_df, 10).collect()
    )


def test_opening_missing_index_raises_job_error(store):
    with pytest.raises(JobError, match="no vector index"):
        VectorIndex(store)


def test_cluster_assignments_are_consistent_and_converged(spark, catalogue):
    ids, vectors = load_unit_vectors(catalogue, "products")
    rows = sorted(product_vector_clusters(spark, catalogue).collect())
    assert [row.product_id for row in rows] == ids
    labels = np.array([row.cluster_id for row in rows])
    centroids = {
        cluster: vectors[labels == cluster].mean(axis=0) for cluster in set(labels)
    }
    assert len(centroids) <= 16
    n_converged, cluster_by_vector = 0, {}
    for row, vector in zip(rows, vectors, strict=True):
        members = np.flatnonzero(labels == row.cluster_id)
        assert (row.cluster_id, row.cluster_size) == (ids[members[0]], len(members))
        distances = {
            cluster: ((vector - centroid) ** 2).sum()
            for cluster, centroid in centroids.items()
        }
        assert row.distance == pytest.approx(distances[row.cluster_id], abs=1e-8)
        assert (
            cluster_by_vector.setdefault(vector.tobytes(), row.cluster_id)
            == row.cluster_id
        )
        n_converged += distances[row.cluster_id] <= min(distances.values()) + 1e-12
    assert n_converged >= 0.95 * len(rows)


def test_clusters_are_compact_deterministic_and_reusable(
    spark, data_dirs, store, tmp_path
):
    data_dir = data_dirs["sf0.1"]
    rows = product_vector_clusters(spark, data_dir, str(store.root)).collect()
    _, vectors = load_unit_vectors(data_dir, "products")
    assert (
        sum(row.distance for row in rows)
        <= 0.7 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )

    spark.read.parquet(f"{data_dir}/products.parquet").repartition(5).write.parquet(
        f"{tmp_path}/products.parquet"
    )
    assert_same_rows(product_vector_clusters(spark, str(tmp_path)), rows)
    assert_same_rows(
        assign_to_stored_clusters(
            store, read_vectors(spark, data_dir, "products", "product_id")
        ),
        rows,
    )


def test_heavily_duplicated_vector_does_not_reduce_cluster_count(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(400, 64))
    data_dir = write_vectors(tmp_path, [*vectors, *[vectors[0]] * 40_000])
    assert (
        product_vector_clusters(spark, data_dir).select("cluster_id").distinct().count()
        == 16
    )


def test_kmeans_raises_when_not_converged(spark, tmp_path):
    data_dir = write_vectors(tmp_path, np.random.default_rng(0).normal(size=(2000, 64)))
    with pytest.raises(JobError, match="not settled"):
        fit_kmeans(
            read_vectors(spark, data_dir, "products", "product_id"),
            4,
            unsettled=0,
            max_passes=1,
        )
