"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.times import (
    MIN_TIME_MICROS,
    DAY,
    to_epoch_micros,
    timedelta_to_micros,
)
from tillwright.operators.ordered import RunningAggregate, with_running_aggregates

_NULL_TIME_BUCKETS = 1024


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, keeping the join eligible for AQE skew handling.

    Spark splits a skewed join only if both sides come straight from a shuffle and no later step
    relies on the join's partitioning. Joining to an aggregate, or aggregating on the join key
    afterwards, silently disables that. An extra join column, derived from the keys, gives the
    join dedicated shuffles. Spark still broadcasts a lookup table that it measures to be small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(F.col(keys[0]).try_cast(df.schema[keys[0]].dataType))
    df = df.withColumn("_key_hash", key_hash)
    lookup = lookup.withColumn("_key_hash", key_hash)
    return df.join(lookup, [*keys, "_key_hash"], how).drop("_key_hash")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    prefer: Column,
    tolerance: timedelta | None = None,
    direction: Literal["backward", "forward", "nearest"] = "backward",
    slice_width: timedelta | None = None,
) -> DataFrame:
    """Add a ``match`` struct to every left row: the right row with the same key that is closest in time, or null.

    ``backward`` searches at or before the left time and ``forward`` at or after it; ``nearest`` searches
    both ways and takes the earlier row at equal distance. Ties between right rows with the same time go to
    the highest ``prefer``. A match may be at most ``tolerance`` away, inclusive. Null keys and null left
    times never match, and a right row with a null time sorts before all others.

    Both sides are unioned into one timeline, which avoids generating pairs of rows.
    """
    if direction not in ("backward", "forward", "nearest"):
        raise ValueError(f"unknown direction '{direction}'")
    event_time = F.col("_at")
    right_record = F.col("_offer")
    payload = F.struct(*(name for name in right.columns if name not in keys))
    right_rows = right.dropna(subset=list(keys)).select(
        *keys,
        F.coalesce(to_epoch_micros(right_time), F.lit(MIN_TIME_MICROS)).alias("_at"),
        F.struct(prefer.alias("prefer"), payload.alias("row")).alias("_offer"),
    )
    # Left rows with a null time never match, so salt them across time slices to avoid skew.
    salted_time = F.pmod(
        F.xxhash64(*left.columns), F.lit(_NULL_TIME_BUCKETS)
    ) * timedelta_to_micros(DAY)
    left_rows = left.withColumn(
        "_at", F.coalesce(to_epoch_micros(left_time), salted_time)
    )

    def build_match_aggregate(reverse: bool) -> RunningAggregate:
        candidate = F.struct(
            (-event_time if reverse else event_time).alias("order"),
            right_record.alias("offer"),
        )
        return RunningAggregate(
            F.max, F.when(right_record.isNotNull(), candidate), reverse=reverse
        )

    aggregates = {
        "_backward": build_match_aggregate(reverse=False),
        "_forward": build_match_aggregate(reverse=True),
    }
    if direction != "nearest":
        aggregates = {f"_{direction}": aggregates[f"_{direction}"]}
    timeline = left_rows.unionByName(right_rows, allowMissingColumns=True)
    left_with_candidates = with_running_aggregates(
        timeline, keys, event_time, aggregates, slice_width
    ).filter(right_record.isNull())

    backward_distance = event_time - F.col("_backward.order")
    forward_distance = -F.col("_forward.order") - event_time
    if direction == "nearest":
        use_forward = backward_distance.isNull() | (
            forward_distance < backward_distance
        )
        best_match = F.when(use_forward, F.col("_forward")).otherwise(
            F.col("_backward")
        )
        distance = F.least(backward_distance, forward_distance)
    else:
        best_match = F.col(f"_{direction}")
        distance = backward_distance if direction == "backward" else forward_distance
    is_valid_match = F.col(left_time).isNotNull()
    if tolerance is not None:
        is_valid_match &= distance <= timedelta_to_micros(tolerance)
    return left_with_candidates.select(
        *left.columns, F.when(is_valid_match, best_match["offer"]["row"]).alias("match")
    )
