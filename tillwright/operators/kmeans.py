"""k-means on L2-normalized vectors. Inputs have a bigint ``id`` and a valid ``vector``.

Unlike MLlib's k-means, the result is independent of row order and partitioning, and each
iteration is one matrix product per batch, which matters with thousands of centroids.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.errors import JobError
from tillwright.functions.vectors import vector_sum
from tillwright.operators.kernels import (
    sum_by_group,
    to_list_array,
    find_nearest_centroids,
    fit_centroids,
    to_normalized_matrix,
)

PILOTS_PER_CENTROID = 16


class Clustering(NamedTuple):
    """A k-means result, one row per cluster. Vectors go to the nearest of ``anchors``; ``centres`` are their means."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: list[int]
    lowest_ids: list[int]


def fit_kmeans(
    vectors: DataFrame, k: int, unsettled: float, max_passes: int = 200
) -> Clustering:
    """Fit at most ``k`` clusters to a non-empty DataFrame of vectors.

    Iterates over all ``vectors`` until the fraction closer to another centroid than to their own is at
    most ``unsettled``. Raises JobError if it does not converge within ``max_passes`` iterations.
    """
    clustering, _ = _run_lloyd_iteration(vectors, _init_centroids(vectors, k), None)
    for _ in range(max_passes):
        next_clustering, n_reassigned = _run_lloyd_iteration(
            vectors, clustering.centres, clustering.anchors
        )
        if n_reassigned <= unsettled * sum(clustering.sizes):
            return clustering
        clustering = next_clustering
    raise JobError(f"the clusters have not settled after {max_passes} passes")


def _init_centroids(vectors: DataFrame, k: int) -> np.ndarray:
    """Pre-cluster around many distinct sampled vectors, then cluster the means, which saves most later iterations."""
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    scaled = F.zip_with(
        "vector",
        F.array_repeat(max_abs, F.size("vector")),
        lambda x, scale: (x / scale).cast("float"),
    )
    directions = vectors.select(scaled.alias("vector")).distinct()
    sample = (
        directions.orderBy(F.xxhash64("vector"))
        .limit(PILOTS_PER_CENTROID * k)
        .toArrow()
    )
    preclusters, _ = _run_lloyd_iteration(
        vectors, to_normalized_matrix(sample["vector"]), None
    )
    return fit_centroids(preclusters.centres, np.array(preclusters.sizes, float), k)


def _run_lloyd_iteration(
    vectors: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None
) -> tuple[Clustering, int]:
    """Assign vectors to ``centroids``, recompute the means, and count reassignments relative to ``prev_centroids``."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(
        (centroids, prev_centroids)
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current, previous = centroids_bc.value
        sums, sizes, n_reassigned = np.zeros(current.shape), *np.zeros(
            (2, len(current)), dtype=np.int64
        )
        min_ids = np.full(len(current), np.iinfo(np.int64).max)
        for batch in filter(len, batches):
            points = to_normalized_matrix(batch["vector"])
            labels = find_nearest_centroids(points, current)[:, 0]
            unique_labels, batch_counts, batch_sums = sum_by_group(points, labels)
            sizes[unique_labels] += batch_counts
            sums[unique_labels] += batch_sums
            np.minimum.at(min_ids, labels, batch["id"].to_numpy())
            if previous is not None:
                np.add.at(
                    n_reassigned,
                    labels,
                    labels != find_nearest_centroids(points, previous)[:, 0],
                )
        columns = [
            np.arange(len(current)),
            sizes,
            n_reassigned,
            min_ids,
            to_list_array(sums),
        ]
        yield pa.record_batch(
            columns, ["cluster", "size", "moved", "lowest", "total"]
        ).filter(sizes > 0)

    schema = (
        "cluster bigint, size bigint, moved bigint, lowest bigint, total array<double>"
    )
    clusters = (
        vectors.select("id", "vector")
        .mapInArrow(compute_partial_sums, schema)
        .groupBy("cluster")
        .agg(
            F.sum("size").alias("size"),
            F.sum("moved").alias("moved"),
            F.min("lowest").alias("lowest"),
            vector_sum("total", centroids.shape[1]).alias("total"),
        )
        .toArrow()
        .sort_by("cluster")
        .to_pydict()
    )
    centroids_bc.destroy()
    # Round off floating-point noise, which depends on the order of summation.
    new_centroids = (
        np.array(clusters["total"]) / np.array(clusters["size"])[:, None]
    ).round(10)
    clustering = Clustering(
        centroids[clusters["cluster"]],
        new_centroids,
        clusters["size"],
        clusters["lowest"],
    )
    return clustering, sum(clusters["moved"])


def assign_clusters(vectors: DataFrame, clustering: Clustering) -> DataFrame:
    """Return each ``id`` with its ``cluster_id`` (lowest id), ``cluster_size`` and squared centroid ``distance``."""
    anchors, centroids, sizes, min_ids = map(np.asarray, clustering)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = to_normalized_matrix(batch["vector"])
            labels = find_nearest_centroids(points, anchors)[:, 0]
            columns = [
                batch["id"],
                min_ids[labels],
                sizes[labels],
                ((points - centroids[labels]) ** 2).sum(axis=1),
            ]
            yield pa.record_batch(
                columns, ["id", "cluster_id", "cluster_size", "distance"]
            )

    schema = "id bigint, cluster_id bigint, cluster_size bigint, distance double"
    return vectors.select("id", "vector").mapInArrow(assign_batches, schema)
