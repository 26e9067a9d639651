"""K-means clustering of product embeddings."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillwright.operators.kmeans import Clustering, assign_clusters, fit_kmeans
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import read_vectors

CENTROIDS = Table(
    "product_cluster_centres",
    "anchor array<double>, centre array<double>, cluster_size bigint, cluster_id bigint",
)


def product_vector_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 16
) -> DataFrame:
    """Cluster the product embeddings with k-means and store the centroids.

    Identical vectors share a cluster, results are deterministic across runs, and at least 98% of the products
    are assigned to their nearest centroid.
    """
    products = read_vectors(spark, data_dir, "products", "product_id")
    centroids = []
    if not products.isEmpty():
        centroids = list(zip(*fit_kmeans(products, k, unsettled=0.02), strict=True))
    store = TableStore(spark, output_dir)
    with store.transaction() as tx:
        tx.replace_with_rows(CENTROIDS, centroids)
    return assign_to_stored_clusters(store, products).withColumnRenamed(
        "id", "product_id"
    )


def assign_to_stored_clusters(store: TableStore, vectors: DataFrame) -> DataFrame:
    """Assign vectors, such as those of new products, to the stored clusters without retraining."""
    columns = store.read(CENTROIDS).toArrow().sort_by("cluster_id").to_pydict().values()
    return assign_clusters(vectors, Clustering(*map(np.array, columns)))
