"""Vector similarity search for saved searches and related products.

Only nonzero embeddings with 64 finite elements are included.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators.neighbor_graph import build_neighbor_graph
from tillwright.operators.neighbors import find_exact_neighbors
from tillwright.operators.vector_index import VectorIndex
from tillwright.sources.store import TableStore
from tillwright.sources.tables import read_vectors


def nearest_products_exact(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products for each saved search by exact cosine similarity."""
    queries = read_vectors(spark, data_dir, "search_vectors", "query_id")
    products = read_vectors(spark, data_dir, "products", "product_id")
    return find_exact_neighbors(queries, products, k).withColumnRenamed(
        "id", "product_id"
    )


def nearest_products_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    reuse_index: bool = False,
) -> DataFrame:
    """Return the approximate top ``k`` products for each saved search using a persisted vector index.

    With ``reuse_index``, search the existing index in ``output_dir`` without rebuilding it.
    """
    store = TableStore(spark, output_dir)
    if reuse_index:
        index = VectorIndex(store)
    else:
        index = VectorIndex.build(
            store, read_vectors(spark, data_dir, "products", "product_id"), k
        )
    queries = read_vectors(spark, data_dir, "search_vectors", "query_id")
    return index.search(queries, k, agreement=0.92).withColumnRenamed(
        "id", "product_id"
    )


def similar_products_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    recall: float = 0.9,
) -> DataFrame:
    """Return the approximate nearest neighbors of every product without an all-pairs comparison.

    The search expands until it meets ``recall``, the fraction of results as close as the true nearest neighbors.
    """
    products = read_vectors(spark, data_dir, "products", "product_id")
    index = VectorIndex.build(TableStore(spark, output_dir), products, k)
    neighbors = build_neighbor_graph(index, products, k, recall)
    return neighbors.withColumnsRenamed({"query_id": "product_id", "id": "neighbor_id"})
