"""View-to-purchase conversions and abandoned carts, using stream-stream self-joins over a 30-minute window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import time_bucket_index
from tillwright.streaming.events import (
    PAYLOAD_COLUMNS,
    format_interval,
    deduplicate_on_time_events,
    filter_on_time_rows,
)
from tillwright.streaming.feeds import open_feed
from tillwright.streaming.sinks import AppendSink

CONVERSION_WINDOW = timedelta(minutes=30)
PURCHASE_BURST_WINDOW = timedelta(minutes=1)


def _is_shopping_event(event_type: str) -> Column:
    return (
        F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & (F.col("event_type") == event_type)
    )


def _get_shopping_events(
    stream: DataFrame, event_type: str, *columns: str
) -> DataFrame:
    return deduplicate_on_time_events(
        stream, _is_shopping_event(event_type), "user_id", "product_id", "ts", *columns
    )


def _interval_join(
    earlier: DataFrame,
    later: DataFrame,
    within: timedelta,
    extra_condition: Column,
    how: str,
) -> DataFrame:
    """Join on user and product where ``later`` occurs 0 to ``within`` after ``earlier``, using those names as aliases.

    The time bound lets Spark evict state. The join key also includes a time bucket, so a hot (user, product)
    key is spread across tasks and each row is compared with at most two buckets of that key's state.
    """
    time_bucket = time_bucket_index(F.unix_micros("event_time"), within)
    earlier = earlier.withColumn("slice", time_bucket).alias("earlier")
    later = later.withColumn(
        "slice", F.explode(F.array(time_bucket - 1, time_bucket))
    ).alias("later")
    join_condition = F.expr(
        f"""earlier.user_id = later.user_id AND earlier.product_id = later.product_id
        AND earlier.slice = later.slice AND later.event_time >= earlier.event_time
        AND later.event_time <= earlier.event_time + INTERVAL {format_interval(within)}"""
    )
    return earlier.join(later, join_condition & extra_condition, how)


def view_purchase_pairs(stream: DataFrame) -> DataFrame:
    """Join each purchase to the same user's views of that product in the preceding 30 minutes."""
    views = _get_shopping_events(stream, "view")
    purchases = _get_shopping_events(stream, "purchase", "amount")
    return _interval_join(
        views, purchases, CONVERSION_WINDOW, F.lit(True), "inner"
    ).select(
        F.col("earlier.event_id").alias("view_id"),
        F.col("later.event_id").alias("purchase_id"),
        "earlier.user_id",
        "earlier.product_id",
        F.col("earlier.ts").alias("view_ts"),
        F.col("later.ts").alias("purchase_ts"),
        "later.amount",
    )


def stream_view_purchase_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Pair each purchase in the stream with the same user's views of that product in the preceding 30 minutes."""
    feed = open_feed(
        spark, data_dir, "activity_log", output_dir, feed_dir, unused=PAYLOAD_COLUMNS
    )
    sink = AppendSink(
        view_purchase_pairs(feed.stream), feed.folder, "view_purchase_pairs"
    )
    feed.run(sink.writer)
    return sink.read()


def abandoned_carts(stream: DataFrame) -> DataFrame:
    """Return cart events with no purchase for the same user and product in the next 30 minutes.

    Purchases are pre-aggregated to the first and last timestamp per minute. This gives the same result, needs
    no deduplication, and limits each cart to about 30 matches regardless of the user's purchase volume.
    """
    purchases_per_minute = (
        filter_on_time_rows(
            stream, _is_shopping_event("purchase"), "user_id", "product_id", "ts"
        )
        .groupBy(
            "user_id",
            "product_id",
            F.window("event_time", format_interval(PURCHASE_BURST_WINDOW)),
        )
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .select(
            "user_id",
            "product_id",
            F.window_time("window").alias("event_time"),
            "first_ts",
            "last_ts",
        )
    )
    cart_time = F.col("earlier.ts")
    # With AND instead of least(), Spark would try to derive watermarks from these predicates and warn in every batch.
    is_converted = F.least(
        F.col("last_ts") >= cart_time,
        F.col("first_ts") <= cart_time + F.lit(CONVERSION_WINDOW),
    )
    carts = _get_shopping_events(stream, "cart", "amount")
    return (
        _interval_join(
            carts,
            purchases_per_minute,
            CONVERSION_WINDOW + PURCHASE_BURST_WINDOW,
            is_converted,
            "left",
        )
        .filter(F.col("first_ts").isNull())
        .select("event_id", "earlier.user_id", "earlier.product_id", "ts", "amount")
    )


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Emit each cart in the stream with no purchase within 30 minutes, once the watermark has passed that window."""
    feed = open_feed(
        spark, data_dir, "activity_log", output_dir, feed_dir, unused=PAYLOAD_COLUMNS
    )
    sink = AppendSink(abandoned_carts(feed.stream), feed.folder, "abandoned_carts")
    feed.run(sink.writer)
    return sink.read()
