"""Scratch storage for intermediate results in the cluster's shared checkpoint folder."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillwright.errors import JobError
from tillwright.session import is_local_master
from tillwright.sources.files import Location

P = ParamSpec("P")

_pending_cleanup: ContextVar[list[Location]] = ContextVar("steps_to_remove")
_materialized_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


@functools.cache
def _local_scratch_folder() -> str:
    return tempfile.mkdtemp(prefix="tillwright-")


def get_scratch_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local_master(spark.sparkContext.master):
        return _local_scratch_folder()
    raise JobError("set spark.checkpoint.dir to a folder that every executor can reach")


def unique_name(prefix: str) -> str:
    """Generate a file or folder name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the scratch folder."""
    return f"{get_scratch_folder(spark)}/{unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the scratch folder and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Parquet also enables downstream
    column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    location = Location(spark, new_scratch_path(spark, "step"))
    df.write.parquet(location.path)
    _pending_cleanup.get([]).append(location)
    materialized = spark.read.schema(df.schema).parquet(location.path)
    _materialized_locations[materialized] = location
    return materialized


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`. Call only after their last use."""
    for df in dfs:
        _materialized_locations.pop(df).remove()


class IterationCheckpointer:
    """Checkpoints the state of each loop iteration and deletes the previous checkpoint."""

    def __init__(self):
        self._latest: list[DataFrame] = []

    def store(self, df: DataFrame) -> DataFrame:
        previous, self._latest = self._latest, [materialize(df)]
        discard(*previous)
        return self._latest[0]


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete everything :func:`materialize` wrote in this context. Consume the results before exiting."""
    locations: list[Location] = []
    token = _pending_cleanup.set(locations)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for location in locations:
            location.remove()


def leaves_only_its_result(operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to materialize its result. Its intermediate files are deleted, even on failure."""

    @functools.wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_cleanup = _pending_cleanup.get([])
        with temporary_steps():
            result = materialize(operator(*args, **kwargs))
            outer_cleanup.append(_pending_cleanup.get().pop())
        return result

    return wrapper
