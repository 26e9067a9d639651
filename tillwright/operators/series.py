"""Range expansion and time series resampling."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.times import (
    DAY,
    to_epoch_micros,
    time_bucket_index,
    timedelta_to_micros,
    timestamp_literal,
)
from tillwright.operators.ordered import with_lags
from tillwright.operators.ranking import latest_per_key

_BLOCK_SIZE = 4096


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column, spread: bool = False
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive, dropping rows with an empty range.

    The range is exploded in blocks, so a long one never has to fit in a single array. With ``spread``
    the blocks are repartitioned first, for ranges that are too long for one task.
    """
    blocks = df.filter(first <= last).withColumn(
        "_block", F.explode(F.sequence(first, last, F.lit(_BLOCK_SIZE)))
    )
    if spread:
        blocks = blocks.repartition(*blocks.columns)
    block_values = F.sequence(
        "_block", F.least(F.col("_block") + (_BLOCK_SIZE - 1), last)
    )
    return blocks.withColumn(output_col, F.explode(block_values)).drop("_block")


def resample_daily(
    changes: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    tiebreak_col: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Resample changes to one row per key and day, forward-filling the value between changes.

    Returns the key, ``day``, ``close`` (the end-of-day value), ``mean`` (the time-weighted average of
    non-null values) and ``n_changes``. A key's series starts on the day of its first change. Changes
    with the same timestamp are deduplicated, keeping the highest ``tiebreak_col``.
    """
    day_micros = timedelta_to_micros(DAY)
    start_micros = timedelta_to_micros(
        datetime.combine(first_day, time()) - datetime(1970, 1, 1)
    )
    ts, day = F.col("_at"), F.col("_day")

    # Clamp earlier changes to just before the range, so deduplication keeps only the latest of them.
    clamped = changes.filter(
        F.col(time_col) < timestamp_literal(last_day + DAY)
    ).select(
        key,
        F.greatest(to_epoch_micros(time_col), F.lit(start_micros - 1)).alias("_at"),
        time_col,
        tiebreak_col,
        value_col,
    )
    deduped = latest_per_key(clamped, [key, "_at"], [time_col, tiebreak_col]).select(
        key, "_at", value_col
    )
    change = F.struct(ts.alias("at"), F.col(value_col).alias("value"))
    deduped = with_lags(deduped, [key], ts, change, ["_before"]).withColumn(
        "_day", time_bucket_index(ts, DAY)
    )

    duration = F.when(
        F.col("_before.value").isNotNull(),
        ts - F.greatest(F.col("_before.at"), day * day_micros),
    )
    daily_stats = deduped.groupBy(key, "_day").agg(
        F.count("*").alias("n_changes"),
        F.zeroifnull(F.sum(F.col("_before.value") * duration)).alias("_area"),
        F.zeroifnull(F.sum(duration)).alias("_held"),
        F.max(change).alias("_last"),
    )
    close = F.col("_last.value")
    close_duration = F.when(
        close.isNotNull(), (day + 1) * day_micros - F.col("_last.at")
    ).otherwise(0)
    weighted_sum = F.col("_area") + F.zeroifnull(close) * close_duration
    next_change_day = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    fill_ranges = daily_stats.withColumns(
        {
            "_mean": F.try_divide(
                weighted_sum.cast("double"), F.col("_held") + close_duration
            ),
            "_until": F.coalesce(next_change_day - 1, F.unix_date(F.lit(last_day))),
        }
    )
    is_change_day = F.col("_each_day") == day
    return explode_range(
        fill_ranges,
        "_each_day",
        F.greatest(day, F.lit(start_micros // day_micros)),
        F.col("_until"),
    ).select(
        key,
        F.date_from_unix_date(F.col("_each_day").cast("int")).alias("day"),
        close.alias("close"),
        F.when(is_change_day, F.col("_mean"))
        .otherwise(close.cast("double"))
        .alias("mean"),
        F.when(is_change_day, F.col("n_changes")).otherwise(0).alias("n_changes"),
    )
