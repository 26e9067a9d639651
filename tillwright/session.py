"""Spark session setup and temporary configuration overrides."""

import math
import os
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Incremental loads, iterations and micro-batches reuse plans that overflow the default cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# In local mode, tasks are small, directory listing is fast, and Hadoop forks a process for many file operations.
LOCAL_MODE_CONF = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.buffer.pageSize": "4m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# This many narrow rows use a few hundred MB in a hash table or a sort.
ROWS_PER_TASK = 1_000_000

# Maps (session, config key) to the original value followed by each active override.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = threading.Lock()


def is_local_master(master: str) -> bool:
    """Return whether a master URL, such as ``local[8]``, selects single-process local mode."""
    return master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("tillwright").config(map=DEFAULT_CONF)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_MODE_CONF if is_local_master(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. The last context to exit, in any thread, restores the original values."""
    with ExitStack() as stack:
        for name, value in settings.items():
            with _overrides_lock:
                previous_value = spark.conf.get(name, None)
                spark.conf.set(name, value)
                _overrides.setdefault((spark, name), [previous_value]).append(value)
            stack.callback(_remove_override, spark, name, value)
        yield


def size_tasks_for_rows(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily tune parallelism to about ``ROWS_PER_TASK`` rows per task, given ``n_rows`` in the largest stage.

    Spark sizes tasks by compressed input bytes, up to a fixed task count. Without tuning, a stage that
    expands its rows, or barely reduces them, needs more memory per task as the input grows.
    """
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = n_tasks <= min(
        n_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    n_partitions = str(math.ceil(n_tasks / n_cores) * n_cores)
    settings = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.files.minPartitionNum": n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # By default, a skewed join partition is split only once it exceeds ten million narrow rows.
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return session_settings(spark, {} if is_small else settings)


def _remove_override(spark: SparkSession, name: str, value: str) -> None:
    with _overrides_lock:
        original, *active = _overrides.pop((spark, name))
        active.remove(value)
        if active:
            _overrides[spark, name] = [original, *active]
            spark.conf.set(name, active[-1])
        elif original is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original)
