"""Tests that operators match naive reference implementations regardless of partitioning."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, time_at
from tillwright.functions.times import to_epoch_micros
from tillwright.operators.baskets import top_partners
from tillwright.operators.graphs import (
    find_ancestor_paths,
    connected_components,
    page_rank,
)
from tillwright.operators.intervals import (
    compute_max_active_level,
    compute_peak_concurrency,
)
from tillwright.operators.joins import asof_join
from tillwright.operators.ordered import (
    RunningAggregate,
    RollingAggregate,
    with_lags,
    with_running_aggregates,
    with_rolling_aggregates,
)
from tillwright.operators.profile import exact_profile, find_frequent_keys
from tillwright.operators.ranking import with_global_rank
from tillwright.operators.series import explode_range
from tillwright.operators.sessions import session_spans
from tillwright.session import session_settings
from tillwright.sources.tables import create_small_dataframe

WIDTHS = [timedelta(minutes=7), timedelta(days=30)]
MANY_SMALL_TASKS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}


def generate_readings(seed, n=200):
    """Generate (id, key, time, value) rows with many ties, around the Unix epoch where timestamps change sign."""
    rng = random.Random(seed)
    times = [time_at(minutes, days=-19723) for minutes in range(-60, 60, 2)]
    return [
        (
            n,
            rng.choice([1, 1, 2, None]),
            rng.choice(times),
            rng.choice([None, *range(-5, 9)]),
        )
        for n in range(n)
    ]


def create_readings_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "id long, key long, time timestamp_ntz, value long"
    )


def aggregate_values(agg_func, rows):
    values = [row[3] for row in rows if row[3] is not None]
    return agg_func(values) if values else None


@pytest.mark.parametrize("width", WIDTHS)
def test_running_aggregates(spark, width):
    rows = generate_readings(1)
    aggregates = {
        "so_far": RunningAggregate(F.sum, F.col("value")),
        "before": RunningAggregate(F.max, F.col("value"), ties=False),
        "after": RunningAggregate(F.sum, F.col("value"), ties=False, reverse=True),
    }
    expected = [
        (
            *row,
            aggregate_values(
                sum,
                [other for other in rows if other[1] == row[1] and other[2] <= row[2]],
            ),
            aggregate_values(
                max,
                [other for other in rows if other[1] == row[1] and other[2] < row[2]],
            ),
            aggregate_values(
                sum,
                [other for other in rows if other[1] == row[1] and other[2] > row[2]],
            ),
        )
        for row in rows
    ]
    assert_same_rows(
        with_running_aggregates(
            create_readings_df(spark, rows),
            ["key"],
            to_epoch_micros("time"),
            aggregates,
            width,
        ),
        expected,
    )


@pytest.mark.parametrize("width", WIDTHS)
def test_lags_cross_slice_boundaries(spark, width):
    rows = generate_readings(2)
    lags_by_key = defaultdict(lambda: [None] * 3)
    expected = []
    for row in sorted(rows, key=lambda row: (row[2], row[0])):
        expected.append((*row, *lags_by_key[row[1]][:3]))
        lags_by_key[row[1]].insert(0, row[3])
    result_df = with_lags(
        create_readings_df(spark, rows),
        ["key"],
        to_epoch_micros("time"),
        F.col("value"),
        "abc",
        ["id"],
        width,
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("slices", [1, 2, 7, 24])
def test_rolling_aggregates_use_inclusive_window_bounds(spark, slices):
    rows = generate_readings(3)
    window_size = timedelta(minutes=24)
    frames = [
        [
            other
            for other in rows
            if other[1] == row[1] and row[2] - window_size <= other[2] <= row[2]
        ]
        for row in rows
    ]
    expected = [
        (*row, aggregate_values(sum, frame), aggregate_values(min, frame))
        for row, frame in zip(rows, frames, strict=True)
    ]
    aggregates = {
        "total": RollingAggregate(F.sum, F.col("value")),
        "least": RollingAggregate(F.min, F.col("value")),
    }
    assert_same_rows(
        with_rolling_aggregates(
            create_readings_df(spark, rows),
            ["key"],
            "time",
            window_size,
            aggregates,
            window_size / slices,
        ),
        expected,
    )


@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
def test_asof_join_matches_closest_row_within_tolerance(spark, direction):
    left = [*generate_readings(4), (999, 1, None, 0)]
    right = generate_readings(5, n=30)
    tolerance = timedelta(minutes=8)

    def find_match(key, time):
        lower_bound = time if direction == "forward" else time - tolerance
        upper_bound = time if direction == "backward" else time + tolerance
        candidates = [
            (n, right_time, value)
            for n, right_key, right_time, value in right
            if right_key == key and lower_bound <= right_time <= upper_bound
        ]
        return min(
            candidates,
            key=lambda candidate: (
                abs(candidate[1] - time),
                candidate[1],
                -candidate[0],
            ),
            default=None,
        )

    options = {
        "prefer": F.col("id"),
        "tolerance": tolerance,
        "direction": direction,
        "slice_width": WIDTHS[0],
    }
    result_df = asof_join(
        create_readings_df(spark, left),
        create_readings_df(spark, right),
        ["key"],
        "time",
        "time",
        **options,
    )
    assert_same_rows(
        result_df,
        [
            (*row, find_match(row[1], row[2]) if row[1] and row[2] else None)
            for row in left
        ],
    )


def test_gap_equal_to_timeout_continues_session(spark):
    times = [time_at(0), time_at(30), time_at(60), time_at(90, microseconds=1)]
    events_df = create_readings_df(spark, [(0, 1, time, 0) for time in [*times, None]])
    expected = [(1, 1, times[0], times[2]), (1, 2, times[3], times[3])]
    assert_same_rows(
        session_spans(events_df, "key", "time", timedelta(minutes=30)), expected
    )


def test_adjacent_intervals_do_not_overlap_and_long_intervals_span_buckets(spark):
    intervals = [
        (time_at(10), time_at(20)),
        (time_at(20), time_at(180)),
        (time_at(130), time_at(140)),
    ]
    intervals_df = create_small_dataframe(
        spark, intervals, "opens timestamp_ntz, closes timestamp_ntz"
    )
    expected = [
        (time_at(0), 1, time_at(10), 2),
        (time_at(60), 1, time_at(60), 0),
        (time_at(120), 2, time_at(130), 1),
    ]
    assert_same_rows(
        compute_peak_concurrency(intervals_df, "opens", "closes", timedelta(hours=1)),
        expected,
    )


def test_max_active_level_falls_back_after_each_higher_level_interval(spark):
    short_intervals = [
        (1, time_at(2 * n), time_at(2 * n + 1), 31 + 31 * (n % 2)) for n in range(25)
    ]
    intervals_df = create_small_dataframe(
        spark,
        [*short_intervals, (1, time_at(0), None, 0)],
        "k int, a timestamp_ntz, b timestamp_ntz, level int",
    )
    expected = [
        row
        for _, start, end, level in short_intervals
        for row in ((1, start, level), (1, end, 0))
    ]
    assert_same_rows(
        compute_max_active_level(intervals_df, "k", "a", "b", "level", max_level=63),
        expected,
    )


def test_connected_components_handles_long_chains_and_hubs_across_partitions(spark):
    nodes = random.Random(6).sample(range(-2000, 2000), 1500)
    chain = nodes[:1000]
    spokes = nodes[1000:1400]
    paired_nodes = nodes[1400:]
    components = [
        chain,
        [*spokes, 9999],
        *(paired_nodes[n : n + 2] for n in range(0, 100, 2)),
    ]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((spoke, 9999) for spoke in spokes),
        *components[2:],
        (7777, 7777),
    ]
    with session_settings(spark, MANY_SMALL_TASKS):
        labels_df = connected_components(
            create_small_dataframe(spark, edges, "a long, b long").repartition(8),
            chunk_edges=32,
        )
    assert_same_rows(
        labels_df,
        [(node, min(component)) for component in components for node in component],
    )


@pytest.mark.parametrize("bucket_edges", [2, 1000])
def test_page_rank_meets_error_bound_on_slow_mixing_graph(spark, bucket_edges):
    edges = [(n, n + 1, 1) for n in range(20)] + [
        (21, 22, 5),
        (22, 21, 1),
        (23, 21, 2),
        (23, 23, 1),
        (23, 0, 1),
    ]
    transition_matrix = np.zeros((24, 24))
    for source, target, weight in edges:
        transition_matrix[source, target] = weight / sum(
            edge[2] for edge in edges if edge[0] == source
        )
    scores = np.linalg.solve(np.eye(24) - 0.85 * transition_matrix.T, np.ones(24))
    edges_df = create_small_dataframe(spark, edges, "a long, b long, weight long")
    actual = dict(page_rank(edges_df, bucket_edges=bucket_edges).collect())
    assert actual == pytest.approx(dict(enumerate(scores / scores.sum())), rel=0.001)


def test_ancestor_paths_handle_deep_chains_cycles_and_orphans(spark):
    edges = [
        (0, None),
        *((n, n - 1) for n in range(1, 150)),
        (-1, -2),
        (-2, -3),
        (-3, -2),
        (-4, 999),
    ]
    expected = [(n, list(range(n, -1, -1)), 0) for n in range(150)]
    expected += [
        (-1, [-1, -2, -3], None),
        (-2, [-2, -3], None),
        (-3, [-3, -2], None),
        (-4, [-4], None),
    ]
    assert_same_rows(
        find_ancestor_paths(
            create_small_dataframe(spark, edges, "id long, up long"), "id", "up"
        ),
        expected,
    )


@pytest.mark.parametrize("small_basket", [0, 3, 4, 100])
def test_top_partners_are_exact_for_any_basket_size_threshold(spark, small_basket):
    rng = random.Random(7)
    baskets = [rng.choices(range(40), k=rng.choice([1, 2, 3, 4])) for _ in range(60)]
    baskets += [list(range(5, 60)), list(range(20, 70, 2)), [3] * 9]
    support = Counter(item for basket in baskets for item in set(basket))
    cooccurrences = Counter(
        pair for basket in baskets for pair in permutations(set(basket), 2)
    )
    expected = []
    for item in support:
        partners = sorted(
            (-n, partner)
            for (antecedent, partner), n in cooccurrences.items()
            if antecedent == item
        )[:3]
        for rank, (negated_count, partner) in enumerate(partners, start=1):
            confidence = -negated_count / support[item]
            expected.append(
                (
                    item,
                    rank,
                    partner,
                    -negated_count,
                    confidence,
                    confidence * len(baskets) / support[partner],
                )
            )
    basket_items = [
        (basket_id, item)
        for basket_id, basket in enumerate([*baskets, [None]])
        for item in basket
    ]
    assert_same_rows(
        top_partners(
            create_small_dataframe(spark, basket_items, "b long, i long"),
            "b",
            "i",
            3,
            small_basket,
        ),
        expected,
    )


def test_exact_profile_distinguishes_values_beyond_double_precision(spark):
    rows = [
        (
            2**60 + n,
            Decimal(10**17 + n % 2),
            [float("nan"), 0.5, None, -8.0][n % 4],
            date(1970, 1, 1 + n),
            None,
        )
        for n in range(8)
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "id long, big decimal(20,0), ratio double, day date, nothing string",
    )
    expected = [
        ("id", 8, 0, 8, *[2.0**60] * 4),
        ("big", 8, 0, 2, *[1e17] * 4),
        ("ratio", 8, 2, 3, -8.0, 0.5, -8.0, 0.5),
        ("day", 8, 0, 8, 0.0, 7.0, 3.0, 4.0),
        ("nothing", 8, 8, 0, *[None] * 4),
    ]
    assert_same_rows(exact_profile(df, (50, 51), n_bins=2), expected)


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS k"
    )
    [row] = find_frequent_keys(keys_df, ["k"], share=0.01).collect()
    assert (row.key_id, row.n_values) == (-1, 400_000) and abs(
        row.approx_rows - 4000
    ) <= 400


def test_global_rank_is_consecutive_across_partitions(spark):
    with session_settings(spark, MANY_SMALL_TASKS):
        ranked_df = with_global_rank(spark.range(500).repartition(3), [F.desc("id")])
    assert_same_rows(ranked_df, [(n, 500 - n) for n in range(500)])


def test_explode_range_spans_blocks_and_skips_reversed_ranges(spark):
    bounds_df = create_small_dataframe(
        spark, [(-3, 9000), (5, 4), (None, 1)], "low long, high long"
    )
    assert_same_rows(
        explode_range(bounds_df, "n", bounds_df.low, bounds_df.high).select("n"),
        [(n,) for n in range(-3, 9001)],
    )
