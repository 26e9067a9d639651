"""Tests that streaming results are independent of batching and restarts, and that expired state is evicted."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    time_at,
    make_event,
    run_sql,
    write_table,
    write_tables,
)
from tillwright.errors import JobError
from tillwright.jobs import JOBS
from tillwright.session import session_settings
from tillwright.streaming import feeds
from tillwright.streaming.alerts import error_alerts
from tillwright.streaming.conversions import abandoned_carts, view_purchase_pairs
from tillwright.streaming.events import deduplicate_stream
from tillwright.streaming.sinks import AppendSink
from tillwright.streaming.upserts import stream_account_upserts, stream_category_revenue
from tillwright.streaming.windows import (
    device_sessions,
    hourly_windows,
    sliding_views,
    stream_hourly_windows,
)


class StreamingQueryHarness:
    """Runs a streaming query on a file source, restarting it from its checkpoint for each new input file."""

    def __init__(self, spark, base_dir, query):
        self.spark, self.inbox = spark, base_dir / "inbox"
        self.n_deliveries, self.batches = 0, []
        self.inbox.mkdir()
        self.table = AppendSink(
            query(feeds.read_feed(spark, str(self.inbox), "activity_log")),
            str(base_dir),
            "out",
        )

    def deliver(self, *rows):
        self.n_deliveries += 1
        write_table(
            self.inbox / f"{self.n_deliveries}.parquet", "activity_log", list(rows)
        )
        with session_settings(self.spark, {"spark.sql.shuffle.partitions": "2"}):
            query = self.table.writer.trigger(availableNow=True).start()
        query.awaitTermination()
        self.batches = query.recentProgress
        return self.table.read()

    @property
    def n_state_rows(self):
        return sum(
            operator.numRowsTotal for operator in self.batches[-1].stateOperators
        )

    def wait_until(self, timestamp):
        """Send a heartbeat row to advance the watermark."""
        return self.deliver({"received_at": timestamp})


def make_shopping_event(event_id, event_type, minute, arrives=None, product_id=1):
    entity_ids = {"user_id": 1, "device_id": 1, "product_id": product_id}
    return make_event(
        event_id,
        time_at(minute),
        received_at=time_at(arrives or minute),
        event_type=event_type,
        **entity_ids,
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_replay_is_exactly_once_after_crash_between_output_and_checkpoint(
    spark, data_dirs, tmp_path, monkeypatch, name
):
    job, data_dir, original_catch_up, n_runs = (
        JOBS[name],
        data_dirs["awkward"],
        feeds.Feed._catch_up,
        0,
    )

    def fail_on_second_batch(*args):
        nonlocal n_runs
        original_catch_up(*args)
        if (n_runs := n_runs + 1) == 2:
            # Without its commit log entry, Spark reprocesses the batch even though its output was already written.
            commit_files = list(Path(tmp_path).glob("checkpoints/*/commits/*1*"))
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
            raise InterruptedError

    monkeypatch.setattr(feeds, "MIN_REPLAY_BATCHES", 5)
    monkeypatch.setattr(feeds.Feed, "_catch_up", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        job(spark, data_dir, str(tmp_path))
    assert_matches_sql(job(spark, data_dir, str(tmp_path)), job, data_dir)


def test_late_events_are_written_to_side_output_unchanged(spark, data_dirs, tmp_path):
    stream_hourly_windows(spark, data_dirs["awkward"], str(tmp_path))
    sql = "SELECT DISTINCT * FROM activity_log WHERE (received_at BETWEEN ts AND ts + INTERVAL 10 MINUTES) IS NOT TRUE"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/late_events"),
        run_sql(data_dirs["awkward"], sql),
    )


def test_deduplication_handles_rows_three_days_late_then_evicts_state(spark, tmp_path):
    harness = StreamingQueryHarness(
        spark, tmp_path, lambda stream: deduplicate_stream(stream, F.lit(True))
    )
    harness.deliver(
        make_event(1, time_at(0)), make_event(2, None, received_at=time_at(days=3))
    )
    output_df = harness.deliver(make_event(1, time_at(0)), make_event(3, time_at(0)))
    assert_same_rows(output_df.select("event_id"), [(1,), (2,), (3,)])
    harness.wait_until(time_at(days=7))
    assert harness.n_state_rows == 0


def test_late_event_merges_two_open_sessions(spark, tmp_path):
    harness = StreamingQueryHarness(spark, tmp_path, device_sessions)
    assert harness.deliver(
        make_shopping_event(1, "view", 0), make_shopping_event(2, "view", 40)
    ).isEmpty()
    harness.deliver(make_shopping_event(3, "purchase", 30, arrives=40))
    assert_same_rows(
        harness.wait_until(time_at(81)), [(1, time_at(0), time_at(40), 3, 1, 0.0)]
    )
    assert harness.n_state_rows == 0


def test_abandoned_cart_is_emitted_only_after_watermark_passes_purchase_window(
    spark, tmp_path
):
    harness = StreamingQueryHarness(spark, tmp_path, abandoned_carts)
    cart_events = [
        make_shopping_event(1, "cart", 0),
        make_shopping_event(2, "cart", 0, product_id=2),
    ]
    assert harness.deliver(*cart_events, make_shopping_event(3, "view", 40)).isEmpty()
    abandoned_df = harness.deliver(
        make_shopping_event(4, "purchase", 30, arrives=40),
        make_shopping_event(5, "view", 42),
    )
    assert_same_rows(abandoned_df.select("event_id"), [(2,)])
    harness.wait_until(time_at(100))
    assert harness.n_state_rows == 0


def test_purchase_joins_with_late_arriving_view(spark, tmp_path):
    harness = StreamingQueryHarness(spark, tmp_path, view_purchase_pairs)
    harness.deliver(
        make_shopping_event(1, "view", 0), make_shopping_event(2, "purchase", 30)
    )
    harness.deliver(
        make_shopping_event(3, "view", 25, arrives=35),
        make_shopping_event(1, "view", 0),
    )
    assert_same_rows(
        harness.wait_until(time_at(100)).select("view_id", "purchase_id"),
        [(1, 2), (3, 2)],
    )
    assert harness.n_state_rows == 0


def test_alert_cooldown_survives_restarts_and_idle_device_state_is_evicted(
    spark, tmp_path
):
    harness = StreamingQueryHarness(
        spark,
        tmp_path,
        lambda stream: error_alerts(stream, quiet_period=timedelta(minutes=30)),
    )
    alerts_df = harness.deliver(
        *(make_shopping_event(n, "error", n) for n in (0, 1, 5)),
        make_shopping_event(20, "view", 25),
    )
    assert_same_rows(alerts_df, [(1, time_at(5), 3)])
    harness.deliver(*(make_shopping_event(n, "error", n) for n in (30, 31, 32, 35)))
    assert_same_rows(
        harness.wait_until(time_at(100)), [(1, time_at(5), 3), (1, time_at(35), 4)]
    )
    assert harness.n_state_rows == 0


@pytest.mark.parametrize(
    ("query", "n_windows"), [(hourly_windows, 1), (sliding_views, 4)]
)
def test_closed_windows_are_evicted_from_state(spark, tmp_path, query, n_windows):
    harness = StreamingQueryHarness(spark, tmp_path, query)
    assert harness.deliver(make_shopping_event(1, "view", 5)).isEmpty()
    assert (
        harness.wait_until(time_at(71)).count() == n_windows
        and harness.n_state_rows == 0
    )


def test_live_feed_ingests_new_files_and_emits_only_closed_windows(spark, tmp_path):
    def run_job():
        windows_df = stream_hourly_windows(
            spark, str(tmp_path), f"{tmp_path}/out", feed_dir=f"{tmp_path}/inbox"
        )
        return windows_df.select("window_start", "n_events")

    (tmp_path / "inbox").mkdir()
    assert run_job().isEmpty()
    write_table(
        tmp_path / "inbox/1.parquet",
        "activity_log",
        [make_event(1, time_at(5)), make_event(2, time_at(80))],
    )
    assert_same_rows(run_job(), [(time_at(0), 1)])
    write_table(
        tmp_path / "inbox/2.parquet",
        "activity_log",
        [
            make_event(1, time_at(5)),
            make_event(3, time_at(90)),
            make_event(4, time_at(140)),
        ],
    )
    assert_same_rows(run_job(), [(time_at(0), 1), (time_at(60), 2)])


@pytest.mark.parametrize("rows_per_batch", [60, 1000])
def test_part_files_with_overlapping_time_ranges_lose_no_rows_at_any_batch_size(
    spark, tmp_path, monkeypatch, rows_per_batch
):
    rows = [
        *(make_event(n, time_at(n)) for n in range(240)),
        {"received_at": time_at(300)},
    ]
    for part in range(4):
        write_table(tmp_path / f"inbox/{part}.parquet", "activity_log", rows[part::4])
    monkeypatch.setattr(feeds, "MAX_ROWS_PER_BATCH", rows_per_batch)
    windows_df = stream_hourly_windows(
        spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/inbox"
    )
    assert_same_rows(
        windows_df.select("window_start", "n_events"),
        [(time_at(60 * hour), 60) for hour in range(4)],
    )


def test_rows_behind_previous_run_watermark_are_quarantined_unless_duplicates(
    spark, tmp_path, caplog
):
    for file_index, rows in enumerate(
        [
            [make_event(1, time_at(5)), make_event(2, time_at(200))],
            [make_event(1, time_at(5)), make_event(3, time_at(6))],
        ]
    ):
        write_table(tmp_path / f"inbox/{file_index}.parquet", "activity_log", rows)
        stream_hourly_windows(
            spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/inbox"
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/overtaken_rows").select("event_id"), [(3,)]
    )
    assert "overtaken_rows" in caplog.text


def test_replay_raises_when_source_table_has_grown(spark, tmp_path):
    def replay(n_events):
        data_dir = write_tables(
            tmp_path / str(n_events),
            activity_log=[make_event(n, time_at(n)) for n in range(n_events)],
        )
        return JOBS["stream_dedup_events"](spark, data_dir, f"{tmp_path}/out")

    assert replay(4).count() == replay(4).count() == 4
    with pytest.raises(JobError, match="has changed"):
        replay(8)


def test_daily_totals_include_very_late_purchases_and_ignore_duplicates(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, products=[{"product_id": 1, "category_id": 4}], categories=[]
    )
    on_time_event = make_shopping_event(1, "purchase", 0)
    late_event = make_shopping_event(2, "purchase", 9, arrives=100_000)
    for file_index, (rows, n_purchases) in enumerate(
        [([on_time_event], 1), ([on_time_event, late_event], 2), ([late_event], 2)]
    ):
        write_table(tmp_path / f"inbox/{file_index}.parquet", "activity_log", rows)
        totals_df = stream_category_revenue(
            spark, data_dir, f"{tmp_path}/out", f"{tmp_path}/inbox"
        )
        assert_same_rows(totals_df, [(time_at(0).date(), 4, None, n_purchases, 0.0)])


def test_account_upserts_remove_empty_groups_from_counts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, accounts=[{"user_id": 1, "created_at": time_at(0), "tier": "free"}]
    )
    for change_id, (op, minute, expected) in enumerate(
        [("U", 1, [("pro", None, 1)]), ("D", 9, []), ("U", 5, [])]
    ):
        change = {
            "change_id": change_id,
            "user_id": 1,
            "op": op,
            "changed_at": time_at(minute),
            "tier": "pro",
        }
        write_table(
            tmp_path / f"inbox/{change_id}.parquet",
            "account_changes",
            [{**change, "received_at": time_at(10)}],
        )
        assert_same_rows(
            stream_account_upserts(
                spark, data_dir, f"{tmp_path}/out", f"{tmp_path}/inbox"
            ),
            expected,
        )


def test_duplicate_burst_is_reduced_before_stateful_deduplication(spark, tmp_path):
    harness = StreamingQueryHarness(
        spark, tmp_path, lambda stream: deduplicate_stream(stream, F.lit(True))
    )
    output_df = harness.deliver(
        {"received_at": time_at(0)},
        *[make_event(0, time_at(0)), make_event(1, time_at(0))] * 20_000,
    )
    assert_same_rows(output_df.select("event_id"), [(0,), (1,)])
    assert (
        harness.batches[0].stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 20
    )


@pytest.mark.parametrize(
    ("name", "kind", "n_rows"),
    [
        ("stream_view_purchase_pairs", "view", 30),
        ("stream_abandoned_carts", "cart", 60),
    ],
)
def test_replay_state_partitions_are_capped_at_default_parallelism(
    spark, tmp_path, monkeypatch, name, kind, n_rows
):
    events = [
        make_shopping_event(n, "purchase" if n % 4 == 1 else kind, n, product_id=n // 2)
        for n in range(120)
    ]
    monkeypatch.setattr(feeds, "ROWS_PER_STATE_PARTITION", 4)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert (
            JOBS[name](
                spark, write_tables(tmp_path, activity_log=events), f"{tmp_path}/out"
            ).count()
            == n_rows
        )
    partitions = {
        state_dir.name
        for state_dir in tmp_path.glob("out/checkpoints/*/state/0/[0-9]*")
    }
    assert len(partitions) == spark.sparkContext.defaultParallelism


def count_state_partitions(output_dir):
    return len(list(output_dir.glob("checkpoints/*/state/0/[0-9]*")))


def test_state_partitions_scale_sublinearly_at_high_parallelism(
    spark, tmp_path, monkeypatch
):
    def replay(n_events):
        run_dir = tmp_path / str(n_events)
        events = [
            make_shopping_event(
                n, "purchase" if n % 4 == 1 else "cart", n, product_id=n // 2
            )
            for n in range(n_events)
        ]
        abandoned_df = JOBS["stream_abandoned_carts"](
            spark, write_tables(run_dir, activity_log=events), f"{run_dir}/out"
        )
        assert_same_rows(
            abandoned_df.select("event_id"),
            [(n,) for n in range(n_events) if n % 4 > 1],
        )
        return count_state_partitions(run_dir / "out")

    monkeypatch.setattr(feeds, "ROWS_PER_STATE_PARTITION", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1000)
    n_partitions_small = replay(32)
    n_partitions_large = replay(128)
    assert n_partitions_small < n_partitions_large <= 2 * n_partitions_small


def test_live_feed_state_partitions_are_bounded_by_max_batch_size(
    spark, tmp_path, monkeypatch
):
    events = [
        make_shopping_event(1, "cart", 0),
        make_shopping_event(2, "cart", 0, product_id=2),
        make_shopping_event(3, "purchase", 30),
    ]
    write_table(
        tmp_path / "inbox/1.parquet",
        "activity_log",
        [*events, {"received_at": time_at(100)}],
    )
    monkeypatch.setattr(feeds, "MAX_ROWS_PER_BATCH", 2 * feeds.ROWS_PER_STATE_PARTITION)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        abandoned_df = JOBS["stream_abandoned_carts"](
            spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/inbox"
        )
    assert_same_rows(abandoned_df.select("event_id"), [(2,)])
    assert count_state_partitions(tmp_path / "out") == 4


def test_devices_sharing_state_rows_have_independent_error_counts_and_cooldowns(
    spark, tmp_path
):
    def make_error_events(devices, *minutes):
        return [
            make_event(100 * d + m, time_at(m), event_type="error", device_id=d)
            for d in devices
            for m in minutes
        ]

    harness = StreamingQueryHarness(spark, tmp_path, error_alerts)
    all_devices = range(1500)
    odd_devices = range(1, 1500, 2)
    harness.deliver(
        *make_error_events(all_devices, 0, 1),
        *make_error_events(odd_devices, 2),
        {"received_at": time_at(13)},
    )
    assert 0 < harness.batches[-1].stateOperators[0].numRowsTotal <= 1024
    alerts_df = harness.deliver(
        *make_error_events(all_devices, 5), {"received_at": time_at(100)}
    )
    assert_same_rows(
        alerts_df,
        [(device, time_at(2 if device % 2 else 5), 3) for device in all_devices],
    )
    assert harness.n_state_rows == 0
