"""Incremental loading of a feed in batches ordered by arrival time."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.times import (
    MIN_TIME_MICROS,
    truncate_to_date,
    to_epoch_micros,
    is_on_dates,
)
from tillwright.sources.scratch import discard, materialize
from tillwright.sources.store import Table, TableStore, Transaction

LOADED_IDS = Table("loaded_ids", "id bigint, received_at timestamp_ntz")


def compute_load_boundaries(df: DataFrame, position: Column, n_loads: int) -> list[int]:
    """Return inclusive upper bounds on ``position`` that split ``df`` into ``n_loads`` batches of similar size.

    Positions must be integers below 2**53. Fewer bounds are returned only if there are too few distinct positions.
    """

    def compute_quantiles(positions: DataFrame) -> list[int]:
        probs = [(i - 1e-6) / n_loads for i in range(1, n_loads + 1)]
        bounds, end = positions.agg(
            F.percentile_approx("position", probs, 100 * n_loads), F.max("position")
        ).first()
        return sorted({*bounds[:-1], end}) if bounds else []

    positions = df.select(position.alias("position"))
    bounds = compute_quantiles(positions)
    # Skew can collapse several quantiles into one value, so fall back to distinct positions.
    return (
        compute_quantiles(positions.distinct()) if 0 < len(bounds) < n_loads else bounds
    )


def compute_daily_checksums(
    df: DataFrame, time_column: str, *columns: str
) -> dict[str, list[int]]:
    """Return the row count and a checksum of the columns for each date of the non-null ``time_column``."""
    checksum = F.sum(F.xxhash64(time_column, *columns).cast("decimal(20,0)"))
    daily_stats = (
        df.groupBy(truncate_to_date(time_column)).agg(F.count("*"), checksum).collect()
    )
    return {str(day): [n_rows, int(hash_sum)] for day, n_rows, hash_sum in daily_stats}


def _changed_dates(
    current: Mapping[str, list[int]], previous: Mapping[str, list[int]]
) -> list[date]:
    """Return the dates whose :func:`compute_daily_checksums` entries are new or changed."""
    return [
        date.fromisoformat(day)
        for day, checksum in current.items()
        if previous.get(day) != checksum
    ]


def refresh_replica(
    store: TableStore, table: Table, source: DataFrame, time_column: str, *keys: str
) -> None:
    """Sync a date-partitioned replica of ``source``, rewriting dates where ``time_column`` or ``keys`` changed."""
    checksums = compute_daily_checksums(source, time_column, *keys)
    progress_key = f"copied_{table.name}"
    if dates := _changed_dates(checksums, store.progress.get(progress_key, {})):
        with store.transaction() as tx:
            tx.replace(
                table,
                source.filter(is_on_dates(time_column, dates)).withColumn(
                    table.partition_by, truncate_to_date(time_column)
                ),
                dates,
            )
            tx.progress[progress_key] = checksums


def load_new_arrivals(
    store: TableStore,
    feed: DataFrame,
    id_column: str,
    handler: Callable[[Transaction, DataFrame], None],
    n_loads: int,
) -> None:
    """Pass each row of ``feed`` with a new ID to ``handler`` exactly once, committing once per batch.

    Rows with the same ID must be exact duplicates. Each commit records the IDs it loaded, so an interrupted
    job can resume and late rows are loaded regardless of ``received_at``. IDs are compared only for arrival
    dates whose row count or checksum changed since the last completed run.
    """
    checksums = compute_daily_checksums(feed, "received_at", id_column)
    if not (dates := _changed_dates(checksums, store.progress.get("loaded_dates", {}))):
        return
    on_changed_dates = is_on_dates("received_at", dates)
    arrival_micros = to_epoch_micros("received_at")
    loaded_ids = (
        store.read(LOADED_IDS)
        .filter(on_changed_dates)
        .select(F.col("id").alias(id_column))
    )
    new_rows = materialize(
        feed.filter(on_changed_dates)
        .distinct()
        .join(loaded_ids, id_column, "left_anti")
    )
    bounds = compute_load_boundaries(new_rows, arrival_micros, n_loads)
    for lower, upper in zip([MIN_TIME_MICROS, *bounds], bounds, strict=False):
        batch = new_rows.filter((arrival_micros > lower) & (arrival_micros <= upper))
        with store.transaction() as tx:
            handler(tx, batch)
            tx.append(LOADED_IDS, batch.withColumnRenamed(id_column, "id"))
    with store.transaction() as tx:
        tx.progress["loaded_dates"] = checksums
    discard(new_rows)
