"""Skew-resistant window functions over time that never send all rows of a hot key to one task.

``Window.partitionBy(key)`` processes a whole key in one task. These operators split time into slices
and run the window per key and slice. Only a few summary rows per slice are ever grouped by the key
alone, so that group grows with the time range rather than the row count. Results do not depend on
the slice width. It defaults to one hour; rows are counted first, and any hour in which a key has a
burst is subdivided. Passing a width or setting ``spark.tillwright.sliceSeconds`` skips that count.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillwright.functions.times import HOUR, to_epoch_micros, timedelta_to_micros
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import create_small_dataframe

SLICE_SECONDS_CONF = "spark.tillwright.sliceSeconds"
BURST_ROWS = 20_000
# A task that processes whole keys runs all their windows and may buffer its rows in several sorts at once.
WHOLE_KEY_TASK_ROWS = 100_000
# Those tasks stay balanced as long as each key is a small fraction of a task.
QUIET_KEY_ROWS = WHOLE_KEY_TASK_ROWS // 20

# Functions that merge two partial results of each supported aggregate; either may be null.
_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.min: F.least,
    F.max: F.greatest,
}


class RunningAggregate(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` of a value over all rows up to the current one.

    ``ties`` controls whether rows at the current position, including the current row, are counted.
    ``reverse`` accumulates from the last row backwards.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column
    ties: bool = True
    reverse: bool = False


class RollingAggregate(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a trailing time window that ends at the current row."""

    aggregate: Callable[[Column | str], Column]
    value: Column


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into cold-key and hot-key rows. Hot keys have more than ``QUIET_KEY_ROWS`` rows.

    Null counts as a key. Cold rows are returned partitioned by key, so per-key windows need no further
    shuffle. Only hot rows need slicing. ``df`` is computed once, and Spark broadcasts the list of hot keys
    only if its measured size is small.
    """
    rows = materialize(df)
    # Joining on a hash lets null keys match. At worst, a collision causes a cold key to be treated as hot.
    key_hash = F.xxhash64(F.lit(0), *keys).alias("_key_hash")
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_n_rows"))
    hot_keys = materialize(
        key_counts.filter(F.col("_n_rows") > QUIET_KEY_ROWS).select(key_hash)
    )
    hashed = rows.select("*", key_hash)
    cold_df, hot_df = (
        hashed.join(hot_keys, "_key_hash", how).drop("_key_hash")
        for how in ("left_anti", "left_semi")
    )
    n_partitions = max(
        math.ceil(rows.count() / WHOLE_KEY_TASK_ROWS),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return cold_df.repartition(n_partitions, *keys), materialize(hot_df)


def _with_slice(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    width: timedelta | None,
    period: timedelta | None = None,
) -> DataFrame:
    """Add ``_position`` and its slice's start position as ``_slice``. Slice boundaries repeat every ``period``."""
    width = width or timedelta(
        seconds=int(df.sparkSession.conf.get(SLICE_SECONDS_CONF, "0"))
    )
    pos, offset = F.col("_position"), F.col("_within")
    phase = F.pmod(pos, F.lit(timedelta_to_micros(period))) if period else pos
    bucketed = df.withColumn("_position", position).withColumn(
        "_within", F.pmod(phase, timedelta_to_micros(width or HOUR))
    )
    bucketed = bucketed.withColumn("_hour", phase - offset)
    slice_start = pos - offset
    if not width and (bursts := _find_bursts(bucketed, keys)):
        bursts_df = create_small_dataframe(
            df.sparkSession,
            bursts,
            "_hour bigint, _from bigint, _to bigint, _step bigint",
        )
        bucketed = bucketed.join(F.broadcast(bursts_df), "_hour", "left")
        burst_offset = F.least(offset, "_to") - F.col("_from")
        slice_start += F.when(
            burst_offset >= 0,
            F.col("_from") + burst_offset - burst_offset % F.col("_step"),
        ).otherwise(0)
    return bucketed.select(*df.columns, pos, slice_start.alias("_slice"))


def _find_bursts(df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Return each hour in which a key has a burst, with the bursts' start and end offsets and the slice width to use.

    A burst of n rows is split into about cbrt(n) slices, which keeps both their size and their count small.
    At most one row per hour is collected, so the result is bounded by the time range.
    """
    first = F.col("_first")
    last = F.col("_last")
    n_rows = F.col("_n_rows")
    hourly_stats = df.groupBy(
        *keys, "_hour", F.col("_position") - F.col("_within")
    ).agg(
        F.min("_within").alias("_first"),
        F.max("_within").alias("_last"),
        F.count("*").alias("_n_rows"),
    )
    bursts_by_hour = hourly_stats.filter(n_rows > BURST_ROWS).groupBy("_hour")
    return bursts_by_hour.agg(
        F.min(first), F.max(last), F.min(F.ceil((last - first + 1) / F.cbrt(n_rows)))
    ).collect()


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    measures: Mapping[str, RunningAggregate],
    slice_width: timedelta | None = None,
) -> DataFrame:
    """Add running aggregates per key, ordered by a non-null ``position`` in microseconds.

    Each slice is seeded with one extra row that holds the aggregate of the preceding slices. That
    row has a null position, so it sorts first in either direction.
    """

    def accumulate(
        name: str, partition_cols: Sequence[str], order_col: str, ties: bool
    ) -> Column:
        measure = measures[name]
        direction = F.desc_nulls_first if measure.reverse else F.asc_nulls_first
        window = Window.partitionBy(*partition_cols).orderBy(direction(order_col))
        return measure.aggregate(name).over(
            window.rangeBetween(Window.unboundedPreceding, 0 if ties else -1)
        )

    sliced = _with_slice(df, keys, position, slice_width).withColumns(
        {name: m.value for name, m in measures.items()}
    )
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *(m.aggregate(name).alias(name) for name, m in measures.items())
    )
    seeds = slice_totals.withColumns(
        {name: accumulate(name, keys, "_slice", ties=False) for name in measures}
    )
    has_value = reduce(operator.or_, map(F.isnotnull, measures))
    seeded = sliced.unionByName(seeds.filter(has_value), allowMissingColumns=True)
    results = {
        name: accumulate(name, [*keys, "_slice"], "_position", m.ties)
        for name, m in measures.items()
    }
    return (
        seeded.withColumns(results)
        .filter(F.col("_position").isNotNull())
        .drop("_position", "_slice")
    )


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    value: Column,
    output_cols: Sequence[str] = ("previous",),
    tiebreak: Sequence[str] = (),
    slice_width: timedelta | None = None,
) -> DataFrame:
    """Add lags of ``value`` per key: lag 1 as ``output_cols[0]``, lag 2 as ``output_cols[1]``, and so on.

    ``position``, in microseconds, and ``tiebreak`` must define a total order within each key. Lags of
    interior rows are computed within their slice. Only the first and last few rows of each slice go
    through a window across slices.
    """
    max_lag = len(output_cols)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_position", *tiebreak)
    key_window = Window.partitionBy(*keys).orderBy("_position", *tiebreak)

    def build_lag_columns(window: Window) -> dict[str, Column]:
        return {
            name: F.lag("_value", offset).over(window)
            for offset, name in enumerate(output_cols, start=1)
        }

    sliced = _with_slice(df, keys, position, slice_width).withColumn("_value", value)
    flagged = sliced.withColumns(
        {
            "_opens": F.lag("_position", max_lag).over(slice_window).isNull(),
            "_closes": F.lead("_position", max_lag).over(slice_window).isNull(),
            **build_lag_columns(slice_window),
        }
    )
    is_slice_head = F.col("_opens")
    boundary_rows = (
        flagged.filter(is_slice_head | F.col("_closes"))
        .withColumns(build_lag_columns(key_window))
        .filter(is_slice_head)
    )
    return (
        flagged.filter(~is_slice_head)
        .unionByName(boundary_rows)
        .select(*df.columns, *output_cols)
    )


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    span: timedelta,
    measures: Mapping[str, RollingAggregate],
    slice_width: timedelta | None = None,
) -> DataFrame:
    """Add per-key rolling aggregates over the inclusive window ``[time - span, time]``.

    A sliding range frame is recomputed for every row, which is quadratic for a hot key. Here each window is
    split into a suffix of its oldest slice, some full slices and a prefix of the row's own slice. The suffix and
    prefix take one pass each, and only the full-slice totals use a sliding frame. ``time`` must not be null.

    Unless ``slice_width`` is given, cold keys are shuffled only once and use ``span`` as their slice width.
    """
    if span <= timedelta(0):
        raise ValueError("span must be positive")
    if slice_width:
        return _rolling_aggregates_by_slice(df, keys, time, span, measures, slice_width)
    cold_df, hot_df = split_hot_keys(df, keys)
    cold_result = _rolling_aggregates_by_slice(
        cold_df, keys, time, span, measures, span
    )
    return cold_result.union(
        _rolling_aggregates_by_slice(hot_df, keys, time, span, measures, None)
    )


def _rolling_aggregates_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    span: timedelta,
    measures: Mapping[str, RollingAggregate],
    slice_width: timedelta | None,
) -> DataFrame:
    span_micros = timedelta_to_micros(span)
    is_own_slice = F.col("_is_own")
    sliced = _with_slice(
        df, keys, to_epoch_micros(time), slice_width, period=span
    ).withColumns(
        {
            "_offset": F.col("_position") - F.col("_slice"),
            **{name: measure.value for name, measure in measures.items()},
        }
    )
    # Each row contributes to its own slice and to the one a span later. Unlike a union, explode preserves partitioning.
    timeline = sliced.withColumn(
        "_is_own", F.explode(F.array(F.lit(True), F.lit(False)))
    ).select(
        *keys,
        F.when(is_own_slice, F.col("_slice"))
        .otherwise(F.col("_slice") + span_micros)
        .alias("_slice"),
        "_offset",
        *(
            F.when(is_own_slice, F.col(name)).alias(name)
            for name in [*df.drop(*keys).columns, *measures]
        ),
        *(
            F.when(~is_own_slice, F.col(name)).alias(f"_oldest_{name}")
            for name in measures
        ),
    )
    has_interior_slices = span_micros > 1 and slice_width != span
    if has_interior_slices:
        interior_window = (
            Window.partitionBy(*keys)
            .orderBy("_slice")
            .rangeBetween(1 - span_micros, -1)
        )
        slice_totals = sliced.groupBy(*keys, "_slice").agg(
            *(m.aggregate(n).alias(n) for n, m in measures.items())
        )
        interior_totals = slice_totals.withColumns(
            {
                name: m.aggregate(name).over(interior_window)
                for name, m in measures.items()
            }
        )
        timeline = timeline.unionByName(
            interior_totals.withColumn("_offset", F.lit(-1)), allowMissingColumns=True
        )

    slice_window = Window.partitionBy(*keys, "_slice")
    prefix_window = slice_window.orderBy("_offset")
    suffix_window = slice_window.orderBy(F.desc("_offset"))
    results = {
        name: _MERGE_FUNCTIONS[aggregate](
            aggregate(name).over(prefix_window),
            aggregate(f"_oldest_{name}").over(suffix_window),
        )
        for name, (aggregate, _) in measures.items()
    }
    return (
        timeline.withColumns(results)
        .filter(F.col(time).isNotNull())
        .select(*df.columns, *measures)
    )
