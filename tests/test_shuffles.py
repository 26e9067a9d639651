"""Tests that jobs keep shuffle volume low and give consistent results for hot and non-hot keys."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    time_at,
    make_event,
    shuffled_rows,
    write_tables,
)
from tests.test_operators import create_readings_df, aggregate_values, generate_readings
from tests.test_scale import (
    NO_BROADCAST_OR_COALESCE_CONF,
    is_distributed_across_tasks,
    create_hot_key_df,
)
from tillwright.jobs import JOBS
from tillwright.operators import ordered
from tillwright.operators.ordered import RollingAggregate, with_rolling_aggregates
from tillwright.operators.sessions import session_paths
from tillwright.session import session_settings
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import create_small_dataframe

N_EVENTS = 2000
GAP = timedelta(minutes=30)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write short sessions for many users, with one hot key (about 20% of events), nulls and duplicates."""
    rng, events = random.Random(1), []
    for n in range(N_EVENTS):
        if n % 5 == 0:
            user_id = rng.choice([0] * 10 + [None, *range(1, 40)])
            start_minute = rng.randrange(30 * 24) * 60
        columns = {
            "event_type": rng.choice(
                [None, *["view", "click", "cart", "purchase"] * 5]
            ),
            "product_id": rng.choice([None, *range(50)]),
            "amount": rng.choice([None, Decimal("-1.25"), Decimal("19.99")]),
            "load_ms": rng.choice([None, rng.randrange(900)]),
        }
        events.append(
            make_event(
                n,
                time_at(start_minute + 10 * rng.randrange(8)) if n % 97 else None,
                user_id=user_id,
                **columns,
            )
        )
    products = [{"product_id": n, "category_id": n % 6 or None} for n in range(45)]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        activity_log=events + events[::50],
        products=products,
    )


def measure_shuffle_rows_per_event(spark, job_name, data_dir):
    """Run the job, check it against the reference SQL and return the number of shuffled rows per event."""
    with shuffled_rows() as shuffle_row_counts:
        result_df = materialize(JOBS[job_name](spark, data_dir))
    assert_matches_sql(result_df, JOBS[job_name], data_dir)
    return sum(shuffle_row_counts) / N_EVENTS


def test_session_paths_shuffle_non_hot_keys_once_after_deduplication(spark, shop):
    assert measure_shuffle_rows_per_event(spark, "top_session_paths", shop) < 2.5


def test_rolling_aggregates_shuffle_non_hot_keys_once_after_deduplication(spark, shop):
    assert measure_shuffle_rows_per_event(spark, "rolling_user_activity", shop) < 2.5


@pytest.mark.parametrize(
    "name", ["top_session_paths", "rolling_user_activity", "activity_cube"]
)
def test_jobs_match_sql_with_mixed_hot_and_non_hot_keys(spark, monkeypatch, shop, name):
    monkeypatch.setattr(ordered, "QUIET_KEY_ROWS", 100)
    assert_matches_sql(JOBS[name](spark, shop), JOBS[name], shop)


@pytest.mark.parametrize("quiet_rows", [1, 1000])
def test_session_paths_handle_nulls_ties_and_duplicate_ids(
    spark, monkeypatch, quiet_rows
):
    monkeypatch.setattr(ordered, "QUIET_KEY_ROWS", quiet_rows)
    rows = [
        *[
            (1, time_at(0), 2, "b"),
            (1, time_at(0), 1, "a"),
            (1, time_at(0), 1, "a"),
            (1, time_at(30), 3, "b"),
            (1, time_at(60), 3, "c"),
        ],
        *[(1, time_at(90, microseconds=1), 4, "c"), (1, time_at(91), 5, "d")],
        *[
            (2, time_at(n), n, step)
            for n, step in enumerate([None, "a", None, None, "b", "c"])
        ],
        *[
            (3, None, 1, "x"),
            (3, None, 2, "y"),
            (3, time_at(0), 3, "a"),
            (3, time_at(1), 4, "b"),
        ],
        *[(None, time_at(0), 1, "a"), (None, time_at(1), 2, "b")],
    ]
    events_df = create_small_dataframe(
        spark, rows, "key long, time timestamp_ntz, id long, step string"
    )
    # Rows with a null timestamp produce no paths, but still consume their key's first session number.
    expected = [
        (1, 1, *"ab"),
        (1, 1, *"bc"),
        (1, 2, *"cd"),
        (2, 1, "a", None),
        (2, 1, *"bc"),
        (3, 2, *"ab"),
    ]
    assert_same_rows(
        session_paths(events_df, "key", "time", "id", "step", GAP, 2), expected
    )
    assert (
        session_paths(events_df.limit(0), "key", "time", "id", "step", GAP, 2).count()
        == 0
    )


def test_paths_of_single_long_session_are_distributed_across_tasks(spark):
    events_df = create_hot_key_df(spark, 80_000).withColumn("step", F.col("id") % 3)
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert is_distributed_across_tasks(
            session_paths(events_df, "key", "time", "id", "step", GAP, 4), "step_1"
        )


@pytest.mark.parametrize("quiet_rows", [1, 80, 1000])
def test_rolling_aggregates_handle_nulls_ties_and_duplicate_ids(
    spark, monkeypatch, quiet_rows
):
    monkeypatch.setattr(ordered, "QUIET_KEY_ROWS", quiet_rows)
    rows = generate_readings(6) + generate_readings(6, n=20)
    duration = timedelta(minutes=24)
    frames = [
        [
            other
            for other in rows
            if other[1] == row[1] and row[2] - duration <= other[2] <= row[2]
        ]
        for row in rows
    ]
    expected = [
        (*row, aggregate_values(sum, frame), aggregate_values(max, frame))
        for row, frame in zip(rows, frames, strict=True)
    ]
    aggregates = {
        "total": RollingAggregate(F.sum, F.col("value")),
        "most": RollingAggregate(F.max, F.col("value")),
    }
    readings_df = create_readings_df(spark, [*rows, (999, 1, None, 5)])
    assert_same_rows(
        with_rolling_aggregates(readings_df, ["key"], "time", duration, aggregates),
        expected,
    )
    assert (
        with_rolling_aggregates(
            readings_df.limit(0), ["key"], "time", duration, aggregates
        ).count()
        == 0
    )


def test_hot_null_key_is_distributed_across_tasks(spark):
    skewed_df = create_hot_key_df(spark, 80_000).withColumn(
        "key", F.nullif("key", F.lit(0))
    )
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert is_distributed_across_tasks(
            with_rolling_aggregates(
                skewed_df,
                ["key"],
                "time",
                GAP,
                {"total": RollingAggregate(F.sum, F.col("id"))},
            ),
            "total",
        )


def test_non_hot_key_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(ordered, "WHOLE_KEY_TASK_ROWS", 100)
    non_hot_df, hot_df = ordered.split_hot_keys(spark.range(3000), ["id"])
    assert (non_hot_df.rdd.getNumPartitions(), non_hot_df.count(), hot_df.count()) == (
        30,
        3000,
        0,
    )


def test_cube_does_not_shuffle_each_user_per_grouping_set(spark, tmp_path):
    events = [
        make_event(
            n,
            time_at(days=n % 14),
            user_id=n % 499,
            product_id=n % 3,
            event_type="view",
        )
        for n in range(N_EVENTS)
    ]
    products = [{"product_id": n, "category_id": n} for n in range(3)]
    assert (
        measure_shuffle_rows_per_event(
            spark,
            "activity_cube",
            write_tables(tmp_path, activity_log=events, products=products),
        )
        < 4
    )


@pytest.mark.parametrize("quiet_rows", [1, N_EVENTS])
def test_cube_counts_distinct_users_with_nulls_and_duplicates(
    spark, monkeypatch, shop, quiet_rows
):
    monkeypatch.setattr(ordered, "QUIET_KEY_ROWS", quiet_rows)
    assert_matches_sql(JOBS["activity_cube"](spark, shop), JOBS["activity_cube"], shop)
