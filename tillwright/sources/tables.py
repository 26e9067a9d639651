"""Input table readers. Each table is one Parquet file or folder, validated against a declared schema."""

import functools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillwright.errors import InputError
from tillwright.functions.vectors import is_valid_vector
from tillwright.sources.files import Location
from tillwright.sources.schemas import EMBEDDING_SIZE, SCHEMAS

# Types in the same family are read-compatible.
_TYPE_FAMILIES = (
    IntegralType,
    (FloatType, DoubleType),
    (TimestampType, TimestampNTZType),
)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    families = (type(expected), *_TYPE_FAMILIES)
    return any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in families
    )


@functools.lru_cache(maxsize=256)
def _validate_schema(
    spark: SparkSession, name: str, schema: str, path: str, modified_at: int
) -> None:
    """Validate a table's schema. Success is cached until the table changes, as reading a footer runs a Spark job."""
    try:
        actual_types = {
            field.name: field.dataType for field in spark.read.parquet(path).schema
        }
    except AnalysisException as error:
        raise InputError(f"table '{name}' at {path} cannot be read: {error}") from error
    mismatches = []
    for field in StructType.fromDDL(schema):
        if field.name not in actual_types:
            mismatches.append(f"column '{field.name}' is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            mismatches.append(f"column '{field.name}' is {actual}, not {expected}")
    if mismatches:
        raise InputError(f"table '{name}' at {path}: {'; '.join(mismatches)}")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, raising InputError if it is missing or fails schema validation.

    Pass ``schema`` for tables that are not declared in ``SCHEMAS``.
    """
    schema = schema or SCHEMAS[name]
    location = Location(spark, f"{data_dir}/{name}.parquet")
    if not location.exists():
        raise InputError(f"table '{name}' is missing: there is nothing at {location}")
    _validate_schema(spark, name, schema, location.path, location.modified_at())
    return spark.read.schema(schema).parquet(location.path)


def deduplicate_events(activity: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event, with ``event_id`` and the given columns.

    Rows with the same ``event_id`` are exact duplicates. Only the selected columns are shuffled,
    and duplicates within a partition are removed before the shuffle.
    """
    return activity.select("event_id", *columns).distinct()


def read_vectors(
    spark: SparkSession, data_dir: str, name: str, id_column: str, *columns: str
) -> DataFrame:
    """Read the rows with a valid embedding, returning ``id``, ``vector`` and the given columns."""
    valid_rows = read_table(spark, data_dir, name).where(
        is_valid_vector(F.col("embedding"), EMBEDDING_SIZE)
    )
    return valid_rows.select(
        F.col(id_column).alias("id"), F.col("embedding").alias("vector"), *columns
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model weights, using Arrow so reads need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
