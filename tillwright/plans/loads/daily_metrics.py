"""Incrementally maintained daily metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.money import to_cents, sum_cents
from tillwright.functions.times import truncate_to_date
from tillwright.sources.arrivals import load_new_arrivals
from tillwright.sources.scratch import discard, materialize
from tillwright.sources.store import Table, TableStore, Transaction
from tillwright.sources.tables import read_table

# Distinct user counts are not additive across loads, so per-user totals are stored for each day.
USER_TOTALS = Table(
    "daily_user_totals",
    "event_date date, event_type string, user_id bigint, n_events bigint, cents bigint",
    partition_by="event_date",
)
METRICS = Table(
    "daily_metrics",
    "event_date date, event_type string, n_events bigint, n_users bigint, total_amount double",
    partition_by="event_date",
)


def add_to_daily_metrics(tx: Transaction, load: DataFrame) -> None:
    """Merge new, already deduplicated events into the affected dates' metrics, without rereading older events."""
    events = load.filter(F.col("ts").isNotNull()).withColumns(
        {"event_date": truncate_to_date("ts"), "cents": to_cents("amount")}
    )
    per_user = events.groupBy("event_date", "event_type", "user_id")
    new_totals = materialize(
        per_user.agg(F.count("*").alias("n_events"), F.sum("cents").alias("cents"))
    )
    affected_dates = METRICS.partitions_of(new_totals)
    metrics = (
        tx.read(USER_TOTALS, affected_dates)
        .unionByName(new_totals)
        .groupBy("event_date", "event_type")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.count_distinct("user_id").alias("n_users"),
            sum_cents("cents").alias("total_amount"),
        )
    )
    tx.replace(METRICS, metrics, affected_dates)
    tx.append(USER_TOTALS, new_totals)
    discard(new_totals)


def refresh_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Incrementally refresh the stored event counts, user counts and amounts per day and event type.

    Processes all events not loaded by an earlier run. A late-arriving event updates its event date, however old.
    """
    store = TableStore(spark, output_dir)
    activity = read_table(spark, data_dir, "activity_log")
    events = activity.select(
        "event_id", "received_at", "ts", "event_type", "user_id", "amount"
    )
    load_new_arrivals(store, events, "event_id", add_to_daily_metrics, n_loads)
    return store.read(METRICS)
