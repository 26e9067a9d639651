"""Publishing the raw event log as a deduplicated table partitioned by event date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.errors import OutputValidationError
from tillwright.functions.times import truncate_to_date, is_on_dates
from tillwright.sources.schemas import SCHEMAS
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import read_table

EVENTS = Table(
    "events_by_day",
    f"{SCHEMAS['activity_log']}, event_date date",
    partition_by="event_date",
)
MANIFEST = Table(
    "manifest",
    """event_date date, n_events bigint, n_copies_dropped bigint, n_late bigint,
    first_ts timestamp_ntz, last_ts timestamp_ntz""",
)

EVENTS_PER_FILE = 2_000_000


def _compute_daily_stats(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    return events.groupBy("event_date").agg(
        F.count("*").alias("n_events"),
        F.count_if(truncate_to_date("received_at") > F.col("event_date")).alias(
            "n_late"
        ),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *extra_aggs,
    )


def _repartition_and_deduplicate(events: DataFrame, manifest: DataFrame) -> DataFrame:
    """Hash-partition each day's events into files. Duplicates are co-located, so deduplication reuses the shuffle."""
    file_counts = manifest.select(
        F.col("event_date").alias("day"),
        F.ceil(F.col("n_events") / EVENTS_PER_FILE).alias("n"),
    )
    joined = events.join(
        F.broadcast(file_counts), F.col("day").eqNullSafe(F.col("event_date"))
    )
    bucketed = joined.select(
        *events.columns, F.pmod(F.xxhash64("event_id"), "n").alias("file")
    )
    return bucketed.repartition("event_date", "file").distinct()


def publish_days(
    store: TableStore, activity: DataFrame, dates: Sequence[date | None] | None = None
) -> None:
    """Publish all partitions, or only ``dates``, where a None entry selects events with a null timestamp.

    The manifest is computed from the input, not from the output, and nothing is committed unless
    the written files match it.
    """
    date_filter = F.lit(True)
    if dates is not None:
        activity = activity.filter(is_on_dates("ts", dates))
        date_filter = F.exists(
            F.lit(list(dates)).cast("array<date>"),
            lambda day: day.eqNullSafe(F.col("event_date")),
        )
    events = activity.withColumn("event_date", truncate_to_date("ts"))
    rows_per_event = events.groupBy("event_id", "event_date", "ts", "received_at").agg(
        F.count("*").alias("n_rows")
    )
    manifest = _compute_daily_stats(
        rows_per_event, F.sum(F.col("n_rows") - 1).alias("n_copies_dropped")
    )
    with store.transaction() as tx:
        tx.replace(
            MANIFEST, tx.read(MANIFEST).filter(~date_filter).unionByName(manifest)
        )
        expected_stats = tx.read(MANIFEST).filter(date_filter)
        tx.replace(
            EVENTS,
            _repartition_and_deduplicate(events, expected_stats),
            dates,
            arranged=True,
        )
        # Safe to collect: both sides have one row per day.
        actual_stats = _compute_daily_stats(tx.read(EVENTS, dates))
        if mismatches := set(actual_stats.collect()) ^ set(
            expected_stats.select(*actual_stats.columns).collect()
        ):
            days = sorted({str(row.event_date) for row in mismatches})
            raise OutputValidationError(
                f"the written events differ from the manifest on {', '.join(days)}"
            )
    store.retire(EVENTS)
    store.retire(MANIFEST)


def publish_activity_by_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only_date: date | None = None,
) -> DataFrame:
    """Publish the deduplicated event log, partitioned by event date, and return the manifest.

    With ``only_date``, that partition is overwritten and the others are left unchanged.
    """
    store = TableStore(spark, output_dir)
    publish_days(
        store,
        read_table(spark, data_dir, "activity_log"),
        [only_date] if only_date else None,
    )
    return store.read(MANIFEST)
