"""Aggregations over time periods, using sweep-line algorithms instead of range joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.times import (
    MAX_TIME_MICROS,
    from_epoch_micros,
    to_epoch_micros,
    time_bucket_index,
    time_bucket_start,
    timedelta_to_micros,
)
from tillwright.operators.ordered import (
    RunningAggregate,
    with_lags,
    with_running_aggregates,
)
from tillwright.operators.series import explode_range
from tillwright.sources.scratch import materialize

# Fenwick tree nodes are numbered from 1, so node 0 is reserved for the additive measures.
_ADDITIVE_NODE = 0

# Use half of a long, so that bits can be summed in any order without intermediate overflow.
_WORD_BITS = 32


def compute_peak_concurrency(
    periods: DataFrame,
    start: str,
    end: str,
    bucket_width: timedelta,
    slice_width: timedelta | None = None,
) -> DataFrame:
    """Compute the maximum number of concurrent periods in each time bucket that has an open period.

    Periods include their start and exclude their end, which must be later. Returns
    ``bucket_start``, ``peak``, ``peak_at`` (when the peak is first reached) and ``n_started``.
    """
    intervals = periods.select(
        to_epoch_micros(start).alias("_from"), to_epoch_micros(end).alias("_to")
    )
    endpoints = intervals.selectExpr("stack(2, _from, 1, _to, -1) AS (_at, _change)")
    # Add a zero-delta row at each bucket start to count the periods carried over from earlier buckets.
    first_bucket = time_bucket_index("_from", bucket_width) + 1
    last_bucket = time_bucket_index(F.col("_to") - 1, bucket_width)
    bucket_starts = explode_range(
        intervals, "_bucket", first_bucket, last_bucket
    ).select(
        (F.col("_bucket") * timedelta_to_micros(bucket_width)).alias("_at"),
        F.lit(0).alias("_change"),
    )
    delta = F.col("_change")
    endpoint_counts = (
        endpoints.unionByName(bucket_starts)
        .groupBy("_at")
        .agg(
            F.count_if(delta == 1).alias("n_started"),
            F.count_if(delta == -1).alias("_ended"),
        )
    )
    aggregates = {
        "_open": RunningAggregate(F.sum, F.col("n_started") - F.col("_ended"))
    }
    concurrency = with_running_aggregates(
        endpoint_counts, [], F.col("_at"), aggregates, slice_width
    )
    return (
        concurrency.filter(F.col("_open") > 0)
        .groupBy(
            time_bucket_start(
                time_bucket_index("_at", bucket_width), bucket_width
            ).alias("bucket_start")
        )
        .agg(
            F.max("_open").alias("peak"),
            from_epoch_micros(F.min_by("_at", F.struct(-F.col("_open"), "_at"))).alias(
                "peak_at"
            ),
            F.sum("n_started").alias("n_started"),
        )
    )


def compute_max_active_level(
    periods: DataFrame, key: str, start: str, end: str, level: str, max_level: int
) -> DataFrame:
    """Compute the maximum ``level`` among each key's open periods, at every time it may change.

    Levels are integers from 0 to ``max_level``. Returns the key, ``since`` and the level, which is null
    while no period is open. A running maximum cannot be retracted when a period ends, so each level
    is tracked as a bit that is set while any period with that level is open.
    """
    intervals = periods.filter(F.col(end).isNull() | (F.col(start) < F.col(end)))
    endpoints = intervals.select(
        key, level, F.expr(f"stack(2, `{start}`, 1, `{end}`, -1) AS (since, _change)")
    ).dropna()
    deltas = endpoints.groupBy(key, level, "since").agg(
        F.sum("_change").alias("_change")
    )
    open_counts = with_running_aggregates(
        deltas,
        [key, level],
        to_epoch_micros("since"),
        {"_open": RunningAggregate(F.sum, F.col("_change"))},
    )

    # +1 where a level's first period opens and -1 where its last one closes.
    transition = (F.sign("_open") - F.sign(F.col("_open") - F.col("_change"))).cast(
        "long"
    )
    bit_delta = transition * F.pow(2, F.col(level) % _WORD_BITS).cast("long")
    word_offsets = {
        f"_word_{offset}": offset for offset in range(0, max_level + 1, _WORD_BITS)
    }

    def sum_bit_deltas(word: str) -> Column:
        return F.sum(
            F.when(
                F.col(level).between(
                    word_offsets[word], word_offsets[word] + _WORD_BITS - 1
                ),
                bit_delta,
            )
        ).alias(word)

    def get_highest_level(word: str) -> Column:
        return F.when(F.col(word) > 0, F.length(F.bin(word)) - 1 + word_offsets[word])

    word_deltas = (
        open_counts.filter(transition != 0)
        .groupBy(key, "since")
        .agg(*map(sum_bit_deltas, word_offsets))
    )
    bitmasks = with_running_aggregates(
        word_deltas,
        [key],
        to_epoch_micros("since"),
        {word: RunningAggregate(F.sum, F.col(word)) for word in word_offsets},
    )
    return bitmasks.select(
        key,
        "since",
        F.coalesce(*map(get_highest_level, reversed(word_offsets))).alias(level),
    )


def aggregate_by_period(
    points: DataFrame,
    periods: DataFrame,
    *,
    key: str,
    time: str,
    member: str,
    sums: Sequence[str],
    period_id: str,
    start: str,
    end: str,
) -> DataFrame:
    """Aggregate the points that fall in each period with the same key, without a range join.

    Periods may overlap. They include their start and exclude their end, and a null end is unbounded.
    Every period of positive length gets one row: its id, ``n_points``, ``n_shared`` (points that also
    fall in another period), ``n_members`` (distinct non-null ``member``) and each of ``sums``.

    A total is the difference between the running sums at a period's endpoints. Distinct counts are not
    additive, but first occurrences are: a point is its member's first in exactly those periods
    that start after the member's previous point. Ranking a key's periods by start turns those into
    a range of ranks, which is mapped to the nodes of a Fenwick tree (Fenwick, 1994). A key with
    n points and p periods costs O(n log p) rather than O(n * p).
    """
    event_time, rank = F.col("_at"), F.col("_rank")
    intervals = periods.select(
        key,
        period_id,
        to_epoch_micros(start).alias("_at"),
        F.coalesce(to_epoch_micros(end), F.lit(MAX_TIME_MICROS)).alias("_end"),
    ).filter(event_time < F.col("_end"))
    timeline = _union_all(
        points.dropna(subset=[key, time]).select(
            key, to_epoch_micros(time).alias("_at"), member, *sums
        ),
        intervals.withColumn("_change", F.lit(1)),
        intervals.select(
            key, F.col("_end").alias("_at"), F.lit(-1).alias("_change")
        ).filter(event_time < MAX_TIME_MICROS),
    )
    # First sweep: at every point and period start, count the periods started so far (the rank) and those still open.
    delta = F.col("_change")
    counters = {
        "_rank": RunningAggregate(F.sum, F.greatest(delta, F.lit(0))),
        "_open": RunningAggregate(F.sum, delta),
    }
    ranked_timeline = materialize(
        with_running_aggregates(timeline, [key], event_time, counters).filter(
            F.col("_open") > 0
        )
    )
    covered_points = ranked_timeline.filter(delta.isNull())

    # Emit each point once for the additive totals, and as a first occurrence for each node covering its rank range.
    additive_rows = covered_points.select(
        key,
        F.lit(_ADDITIVE_NODE).alias("_node"),
        event_time,
        F.lit(1).alias("n_points"),
        (F.col("_open") > 1).cast("int").alias("n_shared"),
        *sums,
    )
    occurrences = (
        covered_points.dropna(subset=[member])
        .groupBy(key, member, rank)
        .agg(F.min(event_time).alias("_at"))
    )
    first_occurrences = with_lags(
        occurrences, [key, member], event_time, rank, ["_seen"]
    ).select(
        key,
        F.explode(_fenwick_nodes_covering(F.zeroifnull("_seen"), rank)).alias("_node"),
        event_time,
        F.lit(1).alias("n_members"),
    )

    # Second sweep: look up the running sums of each period's nodes at its start and at its end.
    probes = (
        ranked_timeline.filter(delta == 1)
        .withColumn(
            "_node",
            F.explode(F.array_append(_fenwick_nodes_containing(rank), _ADDITIVE_NODE)),
        )
        .select(
            key,
            period_id,
            "_node",
            F.expr("stack(2, _at, -1, _end, 1) AS (_at, _sign)"),
        )
    )
    measure_columns = ["n_points", "n_shared", "n_members", *sums]
    exclusive_sums = {
        name: RunningAggregate(F.sum, F.col(name), ties=False)
        for name in measure_columns
    }
    running_totals = with_running_aggregates(
        _union_all(additive_rows, first_occurrences, probes),
        [key, "_node"],
        event_time,
        exclusive_sums,
    )
    return (
        running_totals.filter(F.col("_sign").isNotNull())
        .groupBy(period_id)
        .agg(
            *(
                F.zeroifnull(F.sum(F.col("_sign") * F.col(name))).alias(name)
                for name in measure_columns
            )
        )
    )


def _union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def _powers_of_two(number: Column) -> Column:
    """Return the powers of two less than or equal to a positive number."""
    return F.transform(
        F.sequence(F.lit(0), F.length(F.bin(number)) - 1),
        lambda exponent: F.pow(2, exponent).cast("long"),
    )


def _fenwick_nodes_containing(rank: Column) -> Column:
    """Return the nodes that contain ``rank``. Node ``n`` covers the ranks in ``[n, n + lowest set bit of n)``."""
    set_bits = F.filter(_powers_of_two(rank), lambda bit: rank.bitwiseAND(bit) != 0)
    return F.transform(set_bits, lambda bit: rank - rank % bit)


def _fenwick_nodes_covering(lower: Column, upper: Column) -> Column:
    """Return nodes that cover each rank in ``(lower, upper]`` exactly once, and no rank below that range."""
    unset_bits = F.filter(_powers_of_two(upper), lambda bit: lower.bitwiseAND(bit) == 0)
    return F.filter(
        F.transform(unset_bits, lambda bit: lower - lower % bit + bit),
        lambda node: node <= upper,
    )
