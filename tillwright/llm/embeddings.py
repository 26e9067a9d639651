"""Input validation and vector helpers for the embedding operators."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.vectors import is_valid_vector
from tillwright.operators.ranking import latest_per_key


def select_valid_vectors(embeddings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``vec_id``, with ``id``, ``vector``, the given columns and the vector's ``dimensions``.

    Rows are dropped if the id or any given column is null, or if the vector is null, empty, zero or has
    a null or non-finite component. The remaining rows are deduplicated by id, keeping the vector that sorts last.
    """
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").alias("vector"),
        *columns
    )
    valid_df = vectors_df.dropna().filter(is_valid_vector(F.col("vector")))
    return latest_per_key(valid_df, ["id"], ["vector"]).withColumn(
        "dimensions", F.size("vector")
    )


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dot product of each row pair. Unlike a matrix product, equal pairs give bit-identical results."""
    return (left * right).sum(axis=1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two so that squares neither overflow nor underflow. Preserves cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
