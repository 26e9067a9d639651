"""Column expressions for embeddings stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column, dimensions: int | None = None) -> Column:
    """Check that a vector is nonzero, has only finite, non-null elements and has length ``dimensions``, if given."""
    # NaN sorts above infinity, and array_contains returns null if there is no match and an element is null.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    no_nulls = F.array_contains(vector, F.lit(float("nan")).cast("float")).isNotNull()
    is_valid = no_nulls & (max_abs > 0) & (max_abs < float("inf"))
    return is_valid if dimensions is None else (F.size(vector) == dimensions) & is_valid


def vector_sum(column: str, dimensions: int) -> Column:
    """Sum vectors element-wise, using map-side partial aggregation."""
    return F.expr(
        f"array({', '.join(f'sum(`{column}`[{i}])' for i in range(dimensions))})"
    )
