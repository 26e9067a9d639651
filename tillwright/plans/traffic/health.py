"""Health metrics for the site and its event collector."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.times import (
    DAY,
    HOUR,
    truncate_to_date,
    to_epoch_micros,
    time_bucket_index,
    time_bucket_start,
    timedelta_to_micros,
)
from tillwright.operators.joins import lookup_join
from tillwright.operators.ordered import RunningAggregate, with_running_aggregates
from tillwright.operators.series import explode_range
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import deduplicate_events, read_table

MINUTE = timedelta(minutes=1)
LAG_THRESHOLDS = {
    "n_out_of_order": timedelta(0),
    "n_over_1m": MINUTE,
    "n_over_10m": 10 * MINUTE,
    "n_over_1h": HOUR,
    "n_over_1d": DAY,
}


def count_events_per_hour(activity: DataFrame) -> DataFrame:
    """Return ``n_events`` for each non-empty ``hour`` since the Unix epoch, materialized for reuse."""
    timestamped = activity.filter(F.col("ts").isNotNull())
    events = deduplicate_events(
        timestamped, time_bucket_index(to_epoch_micros("ts"), HOUR).alias("hour")
    )
    return materialize(events.groupBy("hour").agg(F.count("*").alias("n_events")))


def hourly_traffic_anomalies(
    spark: SparkSession, data_dir: str, baseline_days: int = 14, deviations: int = 3
) -> DataFrame:
    """Flag spikes and outages by comparing each hour with the same hour over the previous ``baseline_days`` days.

    Hours without events are zero-filled so that outages can be detected.
    """
    counts = count_events_per_hour(read_table(spark, data_dir, "activity_log"))
    bounds = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    series = (
        explode_range(bounds, "hour", F.col("first"), F.col("last"))
        .join(counts, "hour", "left")
        .fillna(0)
    )

    # Integer sums give a constant baseline exactly zero variance and avoid rounding errors at the threshold.
    n = baseline_days
    count = F.col("n_events").cast("decimal(15,0)")
    total = F.col("total")
    baseline = (
        Window.partitionBy(F.pmod("hour", F.lit(24)))
        .orderBy("hour")
        .rowsBetween(-n, -1)
    )
    sums = series.withColumns(
        {
            "total": F.sum(count).over(baseline),
            "squares": F.sum(count * count).over(baseline),
        }
    )
    scaled_variance = n * F.col("squares") - total * total
    scaled_residual = n * count - total
    stddev = F.sqrt(scaled_variance.cast("double") / (n * (n - 1)))
    return sums.filter(F.col("hour") >= F.col("first") + 24 * n).select(
        time_bucket_start("hour", HOUR).alias("hour_start"),
        "n_events",
        (total.cast("double") / n).alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        F.try_divide(scaled_residual.cast("double") / n, stddev).alias("z_score"),
        (
            scaled_residual * scaled_residual * (n - 1)
            > scaled_variance * (deviations**2 * n)
        ).alias("is_anomaly"),
    )


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily event lateness to help choose watermark delays for streaming jobs.

    An event's lag is how far its timestamp trails the maximum event time received strictly before
    it, which is the delay a watermark must allow. Events timestamped after their arrival are ignored.
    """
    valid_activity = read_table(spark, data_dir, "activity_log").filter(
        F.col("ts") <= F.col("received_at")
    )
    # A bulk load gives many rows the same arrival time, so compute the running max over distinct arrival times.
    arrivals = valid_activity.groupBy("received_at").agg(F.max("ts").alias("newest"))
    aggregates = {"newest": RunningAggregate(F.max, F.col("newest"), ties=False)}
    high_watermarks = with_running_aggregates(
        arrivals, [], to_epoch_micros("received_at"), aggregates
    )

    events = lookup_join(
        deduplicate_events(valid_activity, "ts", "received_at"),
        high_watermarks,
        "received_at",
    )
    lag = F.col("lag")
    return (
        events.withColumn(
            "lag",
            F.greatest(to_epoch_micros("newest") - to_epoch_micros("ts"), F.lit(0)),
        )
        .groupBy(truncate_to_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("n_events"),
            *(
                F.count_if(lag > timedelta_to_micros(limit)).alias(name)
                for name, limit in LAG_THRESHOLDS.items()
            ),
            (F.max(lag) / 1e6).alias("max_lag_seconds"),
        )
    )


def load_time_quantiles_approx(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Return approximate p50, p95 and p99 page load times per day and event type.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    activity = read_table(spark, data_dir, "activity_log")
    valid_activity = activity.filter(F.col("ts").isNotNull() & (F.col("load_ms") >= 0))
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "load_ms", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        deduplicate_events(
            valid_activity,
            truncate_to_date("ts").alias("event_date"),
            "event_type",
            "load_ms",
        )
        .groupBy("event_date", "event_type")
        .agg(
            F.count("*").alias("n_events"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("load_ms").alias("max_ms"),
        )
    )
