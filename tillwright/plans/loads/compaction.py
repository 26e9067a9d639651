"""Compaction of an event table's small files into fewer, evenly sized files sorted by user."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.errors import OutputValidationError
from tillwright.operators.ranking import with_prefix_sum
from tillwright.operators.series import explode_range
from tillwright.sources.arrivals import refresh_replica
from tillwright.sources.schemas import SCHEMAS
from tillwright.sources.scratch import temporary_steps
from tillwright.sources.store import Table, TableStore, Transaction
from tillwright.sources.tables import read_table, create_small_dataframe

LANDED = Table(
    "activity_by_arrival",
    f"{SCHEMAS['activity_log']}, received_date date",
    partition_by="received_date",
)
COMPACTED = Table(
    "activity_by_user",
    f"{SCHEMAS['activity_log']}, file_no int",
    partition_by="file_no",
)
FILE_RANGES = Table(
    "activity_file_ranges",
    """file_no int, first_user_id bigint, first_event_id bigint, last_user_id bigint, last_event_id bigint,
    n_rows bigint""",
)

DEFAULT_FILE_COUNT = 16

_SORT_COLUMNS = ["user_id", "event_id"]


def compact_activity_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_rows: int | None = None,
) -> DataFrame:
    """Compact a replica of the event log into evenly sized files sorted by user, and return each file's key range.

    Every row is kept. Files hold about ``target_rows`` rows, by default 1/16 of the total. A high-volume user
    spans several files, while duplicates of an event stay in one. The new files are committed only after
    validation against the old ones. :func:`read_user_events` uses the ranges for file skipping.
    """
    store = TableStore(spark, output_dir)
    refresh_replica(
        store,
        LANDED,
        read_table(spark, data_dir, "activity_log"),
        "received_at",
        "event_id",
    )
    with temporary_steps(), store.transaction() as tx:
        _compact(tx, tx.read(LANDED).drop("received_date"), target_rows)
    store.retire(COMPACTED)
    store.retire(FILE_RANGES)
    return store.read(FILE_RANGES)


def read_user_events(store: TableStore, user_id: int | None) -> DataFrame:
    """Read one user's events, or anonymous events for None, skipping compacted files whose range excludes the id."""

    def to_sort_key(user_col: Column) -> Column:
        return F.struct(user_col.cast("long").alias("user_id"))

    snapshot = store.snapshot()
    in_range = to_sort_key(F.lit(user_id)).between(
        to_sort_key(F.col("first_user_id")), to_sort_key(F.col("last_user_id"))
    )
    file_numbers = COMPACTED.partitions_of(snapshot.read(FILE_RANGES).filter(in_range))
    return (
        snapshot.read(COMPACTED, file_numbers)
        .filter(F.col("user_id").eqNullSafe(user_id))
        .drop("file_no")
    )


def _compact(tx: Transaction, df: DataFrame, target_rows: int | None) -> None:
    source_stats = _count_and_checksum(df)
    target_rows = target_rows or max(1, math.ceil(source_stats[0] / DEFAULT_FILE_COUNT))
    # Collapse duplicates into one row with a count, so heavily duplicated events do not skew the sort.
    events = with_prefix_sum(
        df.groupBy(*df.columns).count(), _SORT_COLUMNS, "count", "rows_before"
    )
    bucketed = events.withColumn("stretch", F.expr(f"rows_before div {target_rows}"))
    # Safe to collect: there is about one bucket ("stretch") per file.
    bucket_sizes = sorted(bucketed.groupBy("stretch").agg(F.sum("count")).collect())
    file_numbers = create_small_dataframe(
        df.sparkSession,
        list(_assign_file_numbers(bucket_sizes, target_rows)),
        "stretch bigint, file_no int",
    )
    partitioned = bucketed.join(F.broadcast(file_numbers), "stretch").repartition(
        max(1, len(bucket_sizes)), "file_no"
    )
    exploded = explode_range(
        partitioned, "copy", F.lit(1), F.col("count")
    ).sortWithinPartitions("file_no", *_SORT_COLUMNS)
    tx.replace(COMPACTED, exploded, arranged=True)

    written = tx.read(COMPACTED)
    if _count_and_checksum(written.drop("file_no")) != source_stats:
        raise OutputValidationError(
            "the compacted files do not hold the same rows as the old ones"
        )
    bounds = F.min(F.struct(*_SORT_COLUMNS)).alias("first"), F.max(
        F.struct(*_SORT_COLUMNS)
    ).alias("last")
    ranges = written.groupBy("file_no").agg(*bounds, F.count("*").alias("n_rows"))
    tx.replace(
        FILE_RANGES,
        ranges.select("file_no", "first.*", "last.*", "n_rows").toDF(
            *FILE_RANGES.struct.names
        ),
    )


def _assign_file_numbers(
    bucket_sizes: Sequence[tuple[int, int]], target_rows: int
) -> Iterator[tuple[int, int]]:
    """Map buckets to files. A bucket left under half full by preceding duplicates merges with the next if both fit."""
    file_no, rows_in_file = 0, target_rows
    for bucket, n_rows in bucket_sizes:
        if 2 * rows_in_file >= target_rows or rows_in_file + n_rows > 2 * target_rows:
            file_no, rows_in_file = file_no + 1, 0
        rows_in_file += n_rows
        yield bucket, file_no


def _count_and_checksum(df: DataFrame) -> tuple:
    """Return the row count and a checksum of all values. ``xxhash64`` skips nulls, so null flags are hashed too."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return tuple(df.agg(F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))).first())
