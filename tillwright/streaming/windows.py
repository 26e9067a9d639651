"""Tumbling, sliding and session windows over on-time events. Each window is emitted once, when it closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.money import to_cents, sum_cents
from tillwright.functions.times import from_timestamp_ltz
from tillwright.operators.ranking import top_k_per_group
from tillwright.plans.shop import SESSION_GAP, is_purchase, purchase_cents, revenue
from tillwright.sources.store import Table, TableStore, Transaction
from tillwright.streaming.events import (
    PAYLOAD_COLUMNS,
    format_interval,
    is_on_time,
    deduplicate_on_time_events,
    deduplicate_stream,
)
from tillwright.streaming.feeds import open_feed
from tillwright.streaming.sinks import AppendSink, commit_each_batch

TRENDING = Table(
    "trending_products",
    "window_start timestamp_ntz, rank int, product_id bigint, n_views bigint",
)


def hourly_windows(stream: DataFrame) -> DataFrame:
    """Compute event count, total amount and maximum load time per event type in hourly tumbling windows."""
    events = deduplicate_on_time_events(
        stream, F.lit(True), "event_type", "amount", "load_ms"
    )
    hourly_metrics = events.groupBy(F.window("event_time", "1 hour"), "event_type").agg(
        F.count("*").alias("n_events"),
        sum_cents(to_cents("amount")).alias("total_amount"),
        F.max("load_ms").alias("max_load_ms"),
    )
    bounds = from_timestamp_ltz("window.start").alias(
        "window_start"
    ), from_timestamp_ltz("window.end").alias("window_end")
    return hourly_metrics.select(*bounds, "*").drop("window")


def stream_hourly_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Compute hourly metrics per event type from the stream; route events that are not on time to ``late_events``."""
    feed = open_feed(spark, data_dir, "activity_log", output_dir, feed_dir)
    windows_sink = AppendSink(
        hourly_windows(feed.stream), feed.folder, "hourly_windows"
    )
    late_events_sink = AppendSink(
        deduplicate_stream(feed.stream, ~is_on_time()), feed.folder, "late_events"
    )
    feed.run(windows_sink.writer, late_events_sink.writer)
    return windows_sink.read()


def sliding_views(stream: DataFrame) -> DataFrame:
    """Count views per product in one-hour windows that slide every 15 minutes."""
    is_view = (F.col("event_type") == "view") & F.col("product_id").isNotNull()
    return (
        deduplicate_on_time_events(stream, is_view, "product_id")
        .groupBy(F.window("event_time", "1 hour", "15 minutes"), "product_id")
        .agg(F.count("*").alias("n_views"))
        .select(
            from_timestamp_ltz("window.start").alias("window_start"),
            "product_id",
            "n_views",
        )
    )


def stream_trending_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    k: int = 3,
) -> DataFrame:
    """Rank the most viewed products of the last hour, refreshed every 15 minutes from the stream."""

    def rank_closed_windows(tx: Transaction, views: DataFrame) -> None:
        # All rows of a window are emitted in the same batch, so its ranking is final.
        tx.append(
            TRENDING,
            top_k_per_group(
                views, ["window_start"], [F.desc("n_views"), "product_id"], k
            ),
        )

    feed = open_feed(
        spark, data_dir, "activity_log", output_dir, feed_dir, unused=PAYLOAD_COLUMNS
    )
    store = TableStore(spark, feed.folder)
    feed.run(
        commit_each_batch(
            sliding_views(feed.stream), store, TRENDING.name, rank_closed_windows
        )
    )
    return store.read(TRENDING)


def device_sessions(stream: DataFrame) -> DataFrame:
    """Sessionize events by device, ending a session after more than 30 minutes of inactivity.

    Enable ``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition``, as the job
    does, so that a high-volume device's events are merged before the shuffle.
    """
    events = deduplicate_on_time_events(
        stream,
        F.col("device_id").isNotNull(),
        "device_id",
        "ts",
        "event_type",
        "amount",
    )
    session_window = F.session_window("event_time", format_interval(SESSION_GAP))
    grouped = events.select("*", purchase_cents()).groupBy("device_id", session_window)
    sessions = grouped.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_events"),
        F.count_if(is_purchase()).alias("n_purchases"),
        revenue(),
    )
    return sessions.drop("session_window")


def stream_device_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Build device sessions from the event stream, merging partial sessions when events arrive out of order."""
    feed = open_feed(
        spark, data_dir, "activity_log", output_dir, feed_dir, unused=PAYLOAD_COLUMNS
    )
    sink = AppendSink(device_sessions(feed.stream), feed.folder, "device_sessions")
    feed.run(sink.writer)
    return sink.read()
