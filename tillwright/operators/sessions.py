"""Sessionization: split each key's events wherever inactivity exceeds a given gap.

Events are bucketed into time slices as wide as the gap, so no slice can contain the end of one session
and the start of another. Sessions are then derived from each slice's first and last timestamp, so the
events of a hot key are never sorted together. Session paths use slicing only for hot keys.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.times import (
    MIN_TIME_MICROS,
    to_epoch_micros,
    time_bucket_index,
    timedelta_to_micros,
)
from tillwright.operators.joins import lookup_join
from tillwright.operators.ordered import split_hot_keys, with_lags
from tillwright.sources.scratch import materialize


def _sessionize_slices(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    slices = events.groupBy(
        key, time_bucket_index(to_epoch_micros(time_col), gap).alias("_slice")
    ).agg(F.min(time_col).alias("first_ts"), F.max(time_col).alias("last_ts"))
    window = Window.partitionBy(key).orderBy("_slice")
    within_gap = F.col("first_ts") - F.lag("last_ts").over(window) <= F.lit(gap)
    flagged = slices.withColumn("_starts", F.when(within_gap, 0).otherwise(1))
    return flagged.withColumn("session_no", F.sum("_starts").over(window))


def session_spans(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Return one row per session: the key, ``session_no``, ``first_ts`` and ``last_ts``.

    Inactivity of exactly ``gap`` does not end a session. Rows with a null key or timestamp are dropped.
    """
    slices = _sessionize_slices(
        events.dropna(subset=[key, time_col]), key, time_col, gap
    )
    return slices.groupBy(key, "session_no").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def with_session_no(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Add a 1-based ``session_no`` per key. Rows with a null key or timestamp are dropped."""
    session_lookup = _sessionize_slices(events, key, time_col, gap).select(
        key, "_slice", "session_no"
    )
    sliced = events.withColumn(
        "_slice", time_bucket_index(to_epoch_micros(time_col), gap)
    )
    return lookup_join(sliced, session_lookup, [key, "_slice"]).select(
        *events.columns, "session_no"
    )


def session_paths(
    events: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    step_col: str,
    gap: timedelta,
    length: int,
) -> DataFrame:
    """Return every path of ``length`` consecutive steps in a session: the key, ``session_no``, ``step_1``, etc.

    Consecutive events with the same non-null ``step_col`` count as one step. Rows with a null key or
    timestamp are dropped.
    """
    regular_events, hot_events = split_hot_keys(
        events.select(key, time_col, tiebreak_col, step_col).dropna(subset=[key]), [key]
    )
    lag_cols = [f"step_{number}" for number in range(1, length)]
    regular_steps = _session_steps_by_key(
        regular_events, key, time_col, tiebreak_col, step_col, gap, lag_cols[::-1]
    )
    hot_steps = _session_steps_by_slice(
        hot_events, key, time_col, tiebreak_col, step_col, gap, lag_cols[::-1]
    )
    path_cols = [key, "session_no", *lag_cols, F.col(step_col).alias(f"step_{length}")]
    return (
        regular_steps.select(*path_cols)
        .union(hot_steps.select(*path_cols))
        .dropna(subset=["step_1"])
    )


def _session_steps_by_key(
    events: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    step_col: str,
    gap: timedelta,
    lag_cols: Sequence[str],
) -> DataFrame:
    """Return each step with ``session_no`` and the session's preceding steps as ``lag_cols``, sorting once per key."""
    window = Window.partitionBy(key).orderBy("_at", tiebreak_col)
    ts = F.col("_at")
    session_no = F.col("session_no")

    def lag_in_session(offset: int) -> Column:
        return F.when(
            F.lag(session_no, offset).over(window) == session_no,
            F.lag(step_col, offset).over(window),
        )

    timestamped = events.withColumn(
        "_at", F.coalesce(to_epoch_micros(time_col), F.lit(MIN_TIME_MICROS))
    )
    within_gap = ts - F.lag(ts).over(window) <= timedelta_to_micros(gap)
    flagged = timestamped.withColumns(
        {
            "_starts": F.when(within_gap, 0).otherwise(1),
            "_before": F.when(within_gap, F.lag(step_col).over(window)),
        }
    )
    sessionized = flagged.withColumn("session_no", F.sum("_starts").over(window))
    steps = sessionized.filter(
        (ts > MIN_TIME_MICROS) & ~F.col(step_col).eqNullSafe(F.col("_before"))
    )
    return steps.withColumns(
        {name: lag_in_session(offset) for offset, name in enumerate(lag_cols, start=1)}
    )


def _session_steps_by_slice(
    events: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    step_col: str,
    gap: timedelta,
    lag_cols: Sequence[str],
) -> DataFrame:
    """Return the same result as ``_session_steps_by_key``, for keys with any number of events.

    ``with_lags`` reads its input twice, so the input is materialized first.
    """
    session_keys = [key, "session_no"]
    ts = to_epoch_micros(time_col)
    sessionized = materialize(with_session_no(events, key, time_col, gap))
    lagged = with_lags(
        sessionized, session_keys, ts, F.col(step_col), ["_before"], [tiebreak_col]
    )
    steps = materialize(
        lagged.filter(~F.col(step_col).eqNullSafe(F.col("_before"))).drop("_before")
    )
    return with_lags(steps, session_keys, ts, F.col(step_col), lag_cols, [tiebreak_col])
