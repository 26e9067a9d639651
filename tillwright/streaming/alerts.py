"""Error burst alerts, throttled by a quiet period after each alert."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillwright.functions.times import (
    MIN_TIME_MICROS,
    from_epoch_micros,
    timedelta_to_micros,
)
from tillwright.operators.kernels import (
    merge_counts,
    to_global_timeline,
    throttle_rows,
    rolling_sums,
)
from tillwright.streaming.events import PAYLOAD_COLUMNS, deduplicate_on_time_events
from tillwright.streaming.feeds import open_feed
from tillwright.streaming.sinks import AppendSink

DEVICE_GROUPS = 1024

# Packed int64 rows: tallies holds (device, timestamp, error count); quiet_periods holds (device, quiet period end).
_STATE_SCHEMA = "tallies binary, quiet_periods binary"


def error_alerts(
    stream: DataFrame,
    min_errors: int = 3,
    within: timedelta = timedelta(minutes=5),
    quiet_period: timedelta = timedelta(minutes=10),
    n_groups: int = DEVICE_GROUPS,
) -> DataFrame:
    """Emit ``device_id``, ``alert_ts`` and ``n_errors`` when a device reaches ``min_errors`` in a ``within`` window.

    Whether a burst triggers an alert depends on the previous alert's time, which a window aggregation cannot
    express. State therefore holds each device's error counts per timestamp and the end of its quiet period
    until both expire. A timestamp is evaluated once the watermark has passed it. Alerts must be detected
    sequentially, so one task processes all of a device's distinct error timestamps in a batch.

    A Python call costs far more than processing a device's few errors, so devices are hashed into ``n_groups``
    groups that each share a call and a state row. ``n_groups`` does not affect the result, but must not change
    for an existing checkpoint.
    """
    window_micros = timedelta_to_micros(within)
    quiet_micros = timedelta_to_micros(quiet_period)
    if quiet_micros <= 0:
        raise ValueError("quiet_period must be positive")

    def detect_alerts(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_counts, quiet_periods = (
            np.frombuffer(buffer, np.int64)
            for buffer in (state.get if state.exists else (b"", b""))
        )
        quiet_until = dict(quiet_periods.reshape(-1, 2).tolist())
        new_errors = (
            np.column_stack([pdf["device_id"], pdf["at"], np.ones(len(pdf), np.int64)])
            for pdf in batches
        )
        error_counts = [
            stored_counts.reshape(-1, 3),
            *(merge_counts(rows) for rows in new_errors if len(rows)),
        ]
        error_counts = merge_counts(np.concatenate(error_counts))
        devices, times, counts = error_counts.T
        watermark = state.getCurrentWatermarkMs() * 1000

        totals = rolling_sums(
            to_global_timeline(devices, times, window_micros), counts, window_micros
        )
        candidates = np.flatnonzero((totals >= min_errors) & (times <= watermark))
        candidates = candidates[
            times[candidates]
            >= [
                quiet_until.get(device, MIN_TIME_MICROS)
                for device in devices[candidates].tolist()
            ]
        ]
        alert_idx = candidates[
            throttle_rows(
                to_global_timeline(
                    devices[candidates], times[candidates], quiet_micros
                ),
                quiet_micros,
                0,
            )
        ]
        quiet_until.update(
            zip(
                devices[alert_idx].tolist(),
                (times[alert_idx] + quiet_micros).tolist(),
                strict=True,
            )
        )

        # Retained timestamps are re-evaluated on the next call, so also retain the quiet period that suppressed them.
        retain_mask = times + window_micros > watermark
        quiet_periods = np.array([*quiet_until.items()], np.int64).reshape(-1, 2)
        quiet_periods = quiet_periods[
            (quiet_periods[:, 1] > watermark)
            | np.isin(quiet_periods[:, 0], devices[retain_mask])
        ]
        if retain_mask.any() or len(quiet_periods):
            state.update((error_counts[retain_mask].tobytes(), quiet_periods.tobytes()))
            # Time out when the next burst can be evaluated or some state can be evicted.
            timeouts = np.concatenate(
                [
                    times[totals >= min_errors],
                    times + window_micros,
                    quiet_periods[:, 1],
                ]
            )
            state.setTimeoutTimestamp(
                int(timeouts[timeouts > watermark].min()) // 1000 + 1
            )
        elif state.exists:
            state.remove()
        if len(alert_idx):
            yield pd.DataFrame(
                {
                    "device_id": devices[alert_idx],
                    "at": times[alert_idx],
                    "n_errors": totals[alert_idx],
                }
            )

    is_error = (F.col("event_type") == "error") & F.col("device_id").isNotNull()
    errors = deduplicate_on_time_events(stream, is_error, "device_id")
    group_key = F.pmod(F.xxhash64("device_id"), F.lit(n_groups)).alias("group")
    grouped = errors.select(
        group_key, "device_id", F.unix_micros("event_time").alias("at"), "event_time"
    ).groupBy("group")
    alerts = grouped.applyInPandasWithState(
        detect_alerts,
        "device_id bigint, at bigint, n_errors bigint",
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return alerts.select(
        "device_id", from_epoch_micros("at").alias("alert_ts"), "n_errors"
    )


def stream_error_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Raise an alert when a device has three errors within five minutes, then suppress its alerts for ten minutes."""
    feed = open_feed(
        spark, data_dir, "activity_log", output_dir, feed_dir, unused=PAYLOAD_COLUMNS
    )
    sink = AppendSink(error_alerts(feed.stream), feed.folder, "error_alerts")
    feed.run(sink.writer)
    return sink.read()
