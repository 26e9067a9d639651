"""Helpers for building inputs and comparing results."""

import itertools
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwright.plans import get_reference_sql
from tillwright.sources.files import Location
from tillwright.sources.schemas import SCHEMAS

START = datetime(2024, 1, 1)

DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def time_at(minutes=0, **timedelta_kwargs):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def make_event(event_id, ts, **columns):
    """Build an event log row, with ``received_at`` defaulting to the event time."""
    return {"event_id": event_id, "ts": ts, "received_at": ts, **columns}


def write_table(path, table_name, rows):
    """Write dicts as Parquet using the table's declared schema. Omitted columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(data_dir, **tables):
    for table_name, rows in tables.items():
        write_table(f"{data_dir}/{table_name}.parquet", table_name, rows)
    return str(data_dir)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def run_sql(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _sort_rows(rows):
    def sort_key(row):
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            f"{value:.6e}" if isinstance(value, float) else str(value)
            for value in floats_last
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or iterable has the expected rows in any order, within floating-point tolerance."""
    actual = _sort_rows(actual.collect() if hasattr(actual, "collect") else actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df, job, data_dir):
    """Assert that the result matches the column names, types and rows of the job's reference SQL."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_reference_sql(job))
        spark_types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert (
            result_df.dtypes == expected_dtypes
        ), f"got {result_df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(result_df, expected.fetchall())


@contextmanager
def stop_at_commit(number):
    """Simulate a crash at commit ``number`` (1-based), after its data is written but before it is published."""
    original_rename = Location.rename
    commit_counter = itertools.count(1)

    def rename_or_fail(location, target):
        if "_commits" in target.path and next(commit_counter) == number:
            raise InterruptedError
        original_rename(location, target)

    with mock.patch.object(Location, "rename", rename_or_fail), pytest.raises(
        InterruptedError
    ):
        yield


def _collect_shuffle_sizes(plan):
    node_name = plan.nodeName()
    if node_name == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    if node_name == "AdaptiveSparkPlan":
        yield from _collect_shuffle_sizes(plan.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from _collect_shuffle_sizes(plan.plan())
    for child_index in range(plan.children().size()):
        yield from _collect_shuffle_sizes(plan.children().apply(child_index))


@contextmanager
def shuffled_rows():
    """Yield a list that collects the row count of each shuffle for Parquet writes inside the block."""
    original_write = DataFrameWriter.parquet
    shuffle_sizes = []

    def measure_and_write(writer, path):
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        shuffle_sizes.extend(_collect_shuffle_sizes(execution.executedPlan()))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", measure_and_write):
        yield shuffle_sizes
