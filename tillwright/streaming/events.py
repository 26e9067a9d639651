"""The two cleaned views of the raw event stream that the jobs build on: on-time events and all deduplicated events.

A producer may also send heartbeats, rows with only ``received_at`` set. They advance the
watermarks while the stream is idle and are excluded from all outputs.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import to_timestamp_ltz
from tillwright.operators.kernels import first_occurrences
from tillwright.streaming.feeds import open_feed
from tillwright.streaming.sinks import AppendSink

ALLOWED_LATENESS = timedelta(minutes=10)
REDELIVERY_WINDOW = timedelta(days=3)

# Wide columns, needed only by jobs that store complete events.
PAYLOAD_COLUMNS = ("url", "props")


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string in whole seconds, for watermarks and windows."""
    return f"{duration // timedelta(seconds=1)} seconds"


def _watermark_delay(delay: timedelta) -> str:
    """Pad the allowed delay by one second, because Spark drops rows that fall exactly on the watermark."""
    return format_interval(delay + timedelta(seconds=1))


def is_heartbeat() -> Column:
    return F.col("event_id").isNull()


def is_on_time() -> Column:
    """Check whether the event arrived 0 to 10 minutes after ``ts``. A null ``ts`` gives false rather than null."""
    delay = F.col("received_at") - F.col("ts")
    return F.col("ts").isNotNull() & delay.between(
        F.lit(timedelta(0)), F.lit(ALLOWED_LATENESS)
    )


def _with_watermark(
    df: DataFrame,
    time_column: str,
    delay: timedelta,
    condition: Column,
    columns: Sequence[str],
) -> DataFrame:
    # Referencing the time column prevents predicate pushdown below the watermark, so filtered-out rows still advance it.
    row_filter = F.when(condition & ~is_heartbeat(), F.col(time_column)).isNotNull()
    # The projection references it too, to block pushdown of filters that Spark infers from downstream joins.
    projection = (
        F.when(F.col(time_column).isNotNull(), F.col(name)).alias(name)
        for name in columns
    )
    return (
        df.withWatermark(time_column, _watermark_delay(delay))
        .filter(row_filter)
        .select("event_id", time_column, *projection)
    )


def _deduplicate(events: DataFrame, time_column: str) -> DataFrame:
    # Deduplicate locally first: streaming dropDuplicates has no map-side step, so a spike of duplicates would skew one task.
    is_first_local_occurrence = F.arrow_udf(
        first_occurrences, "boolean"
    ).asNondeterministic()
    return events.filter(is_first_local_occurrence("event_id")).dropDuplicates(
        ["event_id", time_column]
    )


def filter_on_time_rows(
    stream: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    """Return on-time events matching ``condition``, including duplicates.

    The result has ``event_id``, the watermarked ``event_time`` and ``columns``. Lateness is determined from
    the row's own timestamps rather than the watermark, which never passes an on-time row in a stream ordered
    by ``received_at``. Results therefore do not depend on batch boundaries.
    """
    on_time = stream.filter(is_on_time() | is_heartbeat())
    timestamped = on_time.withColumn(
        "event_time", to_timestamp_ltz(F.coalesce("ts", "received_at"))
    )
    return _with_watermark(
        timestamped, "event_time", ALLOWED_LATENESS, condition, columns
    )


def deduplicate_on_time_events(
    stream: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    """Return the result of :func:`filter_on_time_rows` with duplicate events removed."""
    return _deduplicate(filter_on_time_rows(stream, condition, *columns), "event_time")


def deduplicate_stream(
    stream: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    """Return deduplicated events matching ``condition``, regardless of lateness.

    The result has ``event_id`` and ``columns``, or all columns if none are given. Duplicates share the same
    ``received_at``, so the watermark uses arrival time and an id is evicted from state after three days.
    """
    columns = columns or tuple(name for name in stream.columns if name != "event_id")
    timestamped = stream.withColumn("arrival_time", to_timestamp_ltz("received_at"))
    events = _with_watermark(
        timestamped, "arrival_time", REDELIVERY_WINDOW, condition, columns
    )
    return _deduplicate(events, "arrival_time").drop("arrival_time")


def stream_dedup_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Deduplicate the at-least-once event stream into a table that holds each event exactly once.

    The table stores all columns; the returned DataFrame selects the main ones.
    """
    feed = open_feed(spark, data_dir, "activity_log", output_dir, feed_dir)
    sink = AppendSink(
        deduplicate_stream(feed.stream, F.lit(True)), feed.folder, "events"
    )
    feed.run(sink.writer)
    return sink.read().select(
        "event_id", "ts", "received_at", "user_id", "event_type", "amount"
    )
