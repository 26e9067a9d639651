"""Tests for load job outputs, failure recovery, idempotency and late-arriving data."""

import shutil
from dataclasses import replace as with_fields
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    time_at,
    make_event,
    run_sql,
    stop_at_commit,
    write_tables,
)
from tillwright.errors import OutputValidationError
from tillwright.plans.accounts import current, erasure, history
from tillwright.plans.loads import collector, daily_metrics, order_exports, publishing
from tillwright.plans.quality import gate
from tillwright.plans.sales import order_facts
from tillwright.sources.arrivals import LOADED_IDS
from tillwright.sources.store import Transaction
from tillwright.sources.tables import read_table

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def make_change_record(change_id, user_id, op, minute, tier=None, arrives=None):
    timestamps = {
        "changed_at": time_at(minute),
        "received_at": time_at(arrives or minute),
    }
    return {
        "change_id": change_id,
        "user_id": user_id,
        "op": op,
        "tier": tier,
        **timestamps,
    }


@pytest.fixture
def run(spark, store, tmp_path_factory):
    """Return a function that runs a job on the given rows, reusing one output directory across calls."""

    def run_job(job, options=None, **tables):
        return job(
            spark,
            write_tables(tmp_path_factory.mktemp("input"), **tables),
            str(store.root),
            **options or {},
        )

    return run_job


@pytest.mark.parametrize(
    ("job", "commit"),
    [
        (current.merge_account_changes, 3),
        (history.build_account_history, 1),
        (daily_metrics.refresh_daily_metrics, 2),
        (order_exports.load_order_exports, 2),
        (publishing.publish_activity_by_day, 1),
        (order_facts.build_order_facts, 1),
    ],
)
def test_job_recovers_from_interruption_and_is_idempotent(
    spark, data_dirs, store, job, commit
):
    with stop_at_commit(commit):
        job(spark, data_dirs["awkward"], str(store.root))
    for _ in range(2):
        assert_matches_sql(
            job(spark, data_dirs["awkward"], str(store.root)), job, data_dirs["awkward"]
        )


def test_late_stale_change_does_not_undo_delete(run):
    changes = [
        make_change_record(2, 1, "D", 20),
        make_change_record(3, 2, "U", 20, "pro"),
    ]
    run(current.merge_account_changes, accounts=[], account_changes=changes)
    late_changes = [
        make_change_record(4, 1, "I", 10, "free", arrives=99),
        make_change_record(1, 2, "U", 20, "free", arrives=99),
    ]
    merged_df = run(
        current.merge_account_changes,
        accounts=[],
        account_changes=changes + late_changes,
    )
    assert_same_rows(merged_df, [(2, "pro", None, None, 3, time_at(20))])


def test_merges_changes_at_or_before_high_watermark(run):
    initial_changes = [
        make_change_record(1, 1, "I", 10),
        make_change_record(2, 2, "I", 20),
    ]
    run(current.merge_account_changes, accounts=[], account_changes=initial_changes)
    late_changes = [make_change_record(3, 1, "D", 20), make_change_record(4, 3, "I", 5)]
    merged_df = run(
        current.merge_account_changes,
        accounts=[],
        account_changes=initial_changes + late_changes,
    )
    assert_same_rows(merged_df.select("user_id"), [(2,), (3,)])


def test_counts_events_at_or_before_high_watermark_exactly_once(run):
    initial_events = [make_event(1, time_at(10)), make_event(2, time_at(20))]
    run(daily_metrics.refresh_daily_metrics, activity_log=initial_events)
    metrics_df = run(
        daily_metrics.refresh_daily_metrics,
        activity_log=[
            *initial_events * 2,
            make_event(3, time_at(20)),
            make_event(4, time_at(0)),
        ],
    )
    assert_same_rows(metrics_df, [(MONDAY, None, 4, 0, None)])


def test_feed_with_skewed_arrival_times_loads_in_multiple_batches(run, store):
    run(
        daily_metrics.refresh_daily_metrics,
        activity_log=[make_event(n, time_at(min(n, 30))) for n in range(100)],
    )
    assert len(store.snapshot().folders(LOADED_IDS)) == 3


def test_merge_writes_only_changed_rows(spark, run, store):
    accounts = [
        {"user_id": user, "created_at": time_at(0), "tier": "free"}
        for user in range(4000)
    ]
    run(current.merge_account_changes, accounts=accounts, account_changes=[])
    files_before = set(Path(store.root.path).glob("accounts*/**/*.parquet"))
    changes = [
        make_change_record(n, 100 * n, "UD"[n % 2], min(n, 12), "pro")
        for n in range(40)
    ]
    merged_df = run(
        current.merge_account_changes, accounts=accounts, account_changes=changes
    )
    assert_same_rows(merged_df.groupBy("tier").count(), [("free", 3960), ("pro", 20)])
    new_files = set(Path(store.root.path).glob("accounts*/**/*.parquet")) - files_before
    assert (
        spark.read.parquet(*map(str, new_files)).count() == 40
        and len(store.snapshot().folders(LOADED_IDS)) == 2
    )


def test_upsert_merges_revisions_then_compacts_into_base_table(spark, store, tmp_path):
    table = with_fields(current.ACCOUNTS, max_folders=2)
    folder_counts = []
    changes = [make_change_record(n, n, "I", 0) for n in range(12)]
    changes += [
        make_change_record(20 + n, n // 3, "U", 1 + n, f"t{n}") for n in range(4)
    ]
    data_dir = write_tables(tmp_path, account_changes=changes)
    states_df = current.changes_to_states(
        read_table(spark, data_dir, "account_changes")
    )
    for batch_filter in ("< 20", "= 20", "= 22", "= 21", "= 23"):
        with store.transaction() as tx:
            table.upsert(
                tx,
                states_df.filter(f"change_id {batch_filter}"),
                current.deciding_states,
            )
            folder_counts.append(len(tx.folders(table.revisions)))
    assert folder_counts == [0, 1, 2, 1, 0]
    assert_same_rows(
        store.read(table).groupBy("tier").count(), [("t2", 1), ("t3", 1), (None, 10)]
    )


def test_late_change_splits_validity_period_for_affected_user_only(run, store):
    accounts = [
        {"user_id": user, "created_at": time_at(0), "tier": "free"}
        for user in range(1, 20)
    ]
    changes = [make_change_record(1, 1, "U", 30, "free")]
    run(history.build_account_history, accounts=accounts, account_changes=changes)
    folders_before = set(store.snapshot().folders(history.HISTORY))

    late_change = make_change_record(2, 1, "U", 10, "pro", arrives=99)
    history_df = run(
        history.build_account_history,
        accounts=accounts,
        account_changes=[*changes, late_change],
    )
    expected = [
        (1, "free", None, time_at(10)),
        (2, "pro", time_at(10), time_at(30)),
        (3, "free", time_at(30), None),
    ]
    assert_same_rows(
        history_df.filter("user_id = 1").select(
            "version", "tier", "valid_from", "valid_to"
        ),
        expected,
    )
    assert (
        history_df.count() == 21
        and set(store.snapshot().folders(history.HISTORY)) == folders_before
    )
    assert store.read(history.HISTORY.revisions).count() == 3


@pytest.mark.parametrize("n_accounts", [1, 40])
def test_late_changes_can_merge_and_resplit_validity_periods(run, n_accounts):
    accounts = [
        {"user_id": user, "created_at": time_at(0), "tier": "free"}
        for user in range(n_accounts)
    ]
    changes = [
        make_change_record(n, 0, "U", 30, tier, arrives=30 + n)
        for n, tier in enumerate(["pro", "free", "plus"])
    ]
    expected = [
        [(1, "free", False), (2, "pro", True)],
        [(1, "free", True)],
        [(1, "free", False), (2, "plus", True)],
    ]
    for n_arrived, expected_periods in enumerate(expected, start=1):
        history_df = run(
            history.build_account_history,
            accounts=accounts,
            account_changes=changes[:n_arrived],
        )
        assert_same_rows(
            history_df.filter("user_id = 0").select("version", "tier", "is_current"),
            expected_periods,
        )


def test_late_event_rewrites_only_its_partition_without_double_counting_user(
    run, store
):
    events = [
        make_event(1, time_at(0), user_id=7),
        make_event(2, time_at(days=1), user_id=7),
    ]
    run(daily_metrics.refresh_daily_metrics, activity_log=events)
    tuesday_folders = store.snapshot().folders(daily_metrics.METRICS, [TUESDAY])
    late_event = make_event(3, time_at(5), user_id=7, received_at=time_at(days=400))
    metrics_df = run(
        daily_metrics.refresh_daily_metrics, activity_log=[*events, late_event]
    )
    assert_same_rows(
        metrics_df, [(MONDAY, None, 2, 1, None), (TUESDAY, None, 1, 1, None)]
    )
    assert store.snapshot().folders(daily_metrics.METRICS, [TUESDAY]) == tuesday_folders


def test_stale_export_does_not_overwrite_orders_and_rejects_include_reason(run, store):
    def make_export_rows(file_name, day, first_id, *lines):
        file_metadata = {"file_name": file_name, "exported_at": time_at(days=day)}
        return [
            {"line_id": n, "raw_line": line, **file_metadata}
            for n, line in enumerate(lines, start=first_id)
        ]

    # Synthetic malformed lines, mapped to their expected reject reasons.
    malformed_lines = {
        None: "null_line",
        '1,"2': "bad_quoting",
        "": "wrong_field_count",
        "1,,2024,open,1,": "bad_order_date",
    }
    newer_export = make_export_rows(
        "new.csv", 2, 0, order_exports.HEADER, "1,,2024-01-01,Paid,5,", *malformed_lines
    )
    run(order_exports.load_order_exports, order_exports=newer_export)
    older_export = make_export_rows("old.csv", 1, 50, "1,,2024-01-01,open,5,")
    orders_df = run(
        order_exports.load_order_exports, order_exports=newer_export + older_export
    )
    assert_same_rows(orders_df, [(1, None, MONDAY, "paid", Decimal(5), None, 2)])
    rejects_df = store.read(order_exports.REJECTS).select(
        "file_name", "raw_line", "reason"
    )
    assert_same_rows(
        rejects_df, [("new.csv", *entry) for entry in malformed_lines.items()]
    )


def test_two_files_load_in_separate_batches(run, store):
    lines = [
        {
            "line_id": n,
            "file_name": f"{n}.csv",
            "exported_at": time_at(0),
            "raw_line": "",
        }
        for n in range(2)
    ]
    with stop_at_commit(2):
        run(order_exports.load_order_exports, order_exports=lines)
    assert store.read(order_exports.LOADED_FILES).count() == 1


def test_lower_line_id_in_later_file_replaces_stored_event(run, store):
    def make_line(line_id, file_name, day):
        raw_line = f'{{"event_id": 1, "ts": "2024-01-0{day}T00:00:00Z"}}'
        return {
            "line_id": line_id,
            "file_name": file_name,
            "received_at": time_at(0),
            "raw_line": raw_line,
        }

    initial_lines = [make_line(5, "b.jsonl", 1), make_line(6, "b.jsonl", 0)]
    run(collector.ingest_collector_lines, collector_lines=initial_lines)
    for _ in range(2):
        status_df = run(
            collector.ingest_collector_lines,
            collector_lines=[*initial_lines, make_line(2, "a.jsonl", 2)],
        )
        assert_same_rows(
            status_df.select("line_id", "status"),
            [(2, "ok"), (5, "duplicate"), (6, "bad_ts")],
        )
    assert [
        Path(folder).name for folder in store.snapshot().folders(collector.EVENTS)
    ] == ["event_date=2024-01-02"]
    assert_same_rows(
        store.read(collector.QUARANTINE),
        [(6, "b.jsonl", initial_lines[1]["raw_line"], "bad_ts")],
    )
    assert_same_rows(
        store.read(collector.LOADED_FILES), [("a.jsonl", 1), ("b.jsonl", 2)]
    )


def test_republishing_one_date_leaves_other_partitions_unchanged(run, store):
    events = [
        make_event(1, time_at(0)),
        make_event(1, time_at(0)),
        make_event(2, time_at(days=1)),
        make_event(3, None, received_at=time_at(0)),
    ]
    run(publishing.publish_activity_by_day, activity_log=events)
    other_partition_files = sorted(
        store.read(publishing.EVENTS, [MONDAY, None]).inputFiles()
    )
    all_events = [*events, make_event(4, time_at(1)), make_event(5, time_at(1, days=1))]
    manifest_df = run(
        publishing.publish_activity_by_day,
        {"only_date": TUESDAY},
        activity_log=all_events,
    )
    assert_same_rows(
        manifest_df.select(manifest_df.columns[:3]),
        [(MONDAY, 1, 1), (TUESDAY, 2, 0), (None, 1, 0)],
    )
    assert (
        sorted(store.read(publishing.EVENTS, [MONDAY, None]).inputFiles())
        == other_partition_files
    )
    assert len(store.read(publishing.EVENTS).inputFiles()) == 3


def test_direct_parquet_read_returns_each_event_once_after_interruption_and_reruns(
    spark, run, store
):
    events = [make_event(1, time_at(0)), make_event(2, time_at(days=1))]
    with stop_at_commit(1):
        run(publishing.publish_activity_by_day, activity_log=events)
    for options in ({}, {}, {"only_date": TUESDAY}):
        run(publishing.publish_activity_by_day, options, activity_log=events)
        assert_same_rows(
            spark.read.parquet(f"{store.root}/events_by_day").select("event_id"),
            [(1,), (2,)],
        )


def test_null_date_partition_can_be_published_independently(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path,
        activity_log=[
            make_event(1, time_at(0)),
            make_event(2, None, received_at=time_at(0)),
        ],
    )
    publishing.publish_days(store, read_table(spark, data_dir, "activity_log"), [None])
    assert_same_rows(store.read(publishing.MANIFEST), [(None, 1, 0, 0, None, None)])


def test_write_with_missing_rows_is_not_published(run, store, monkeypatch):
    original_replace = Transaction.replace

    def lossy_replace(tx, table, df, *args, **kwargs):
        original_replace(
            tx,
            table,
            df.limit(1) if table is publishing.EVENTS else df,
            *args,
            **kwargs,
        )

    monkeypatch.setattr(Transaction, "replace", lossy_replace)
    with pytest.raises(OutputValidationError, match="2024-01-01"):
        run(
            publishing.publish_activity_by_day,
            activity_log=[make_event(1, time_at(0)), make_event(2, time_at(0))],
        )
    assert store.read(publishing.EVENTS).isEmpty()


def test_every_event_is_released_quarantined_or_withheld(run, store):
    passing_batch = [
        make_event(n, time_at(n), event_type="view") for n in range(19)
    ] + [make_event(19, time_at(0))]
    failing_batch = [
        make_event(20, time_at(days=1), event_type="view"),
        make_event(21, time_at(days=2), received_at=time_at(days=1), product_id=9),
    ]
    report_df = run(
        gate.validate_activity_batches,
        activity_log=2 * (passing_batch + failing_batch),
        products=[{"product_id": 1}],
    )
    assert_same_rows(
        report_df.select("batch_date", "passed"), [(MONDAY, True), (TUESDAY, False)]
    )
    assert_same_rows(
        store.read(gate.RELEASED).select("event_id"), [(n,) for n in range(19)]
    )
    quarantined_df = store.read(gate.QUARANTINE).select("event_id", "broken_rules")
    assert_same_rows(
        quarantined_df,
        [(19, ["incomplete"]), (21, ["incomplete", "future", "unknown_product"])],
    )


def test_facts_and_orphaned_lines_reconcile_with_source_count(spark, data_dirs, store):
    facts_df = order_facts.build_order_facts(
        spark, data_dirs["awkward"], str(store.root)
    )
    expected_orphans = run_sql(
        data_dirs["awkward"],
        "FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey",
    )
    assert_same_rows(store.read(order_facts.ORPHANED_LINES), expected_orphans)
    [(n_lines,)] = run_sql(data_dirs["awkward"], "SELECT count(*) FROM lineitem")
    assert (
        expected_orphans
        and facts_df.agg(F.sum("n_lines")).first()[0] + len(expected_orphans) == n_lines
    )


@pytest.fixture
def erasure_tables():
    day_user_pairs = [(0, 1), (0, 2), (0, 2), (0, None), (1, 1), (2, 2)]
    return {
        "account_changes": [
            make_change_record(1, 1, "D", 0),
            make_change_record(2, 2, "D", 0),
            make_change_record(3, 2, "I", 0),
        ],
        "activity_log": [
            make_event(10 * day + (user or 0), time_at(days=day), user_id=user)
            for day, user in day_user_pairs
        ],
        "device_logins": [{"device_id": 1, "user_id": 1, "login_at": time_at(0)}],
    }


def test_erasure_purges_closed_accounts_and_rewrites_only_affected_partitions(
    spark, run, store, erasure_tables
):
    run(erasure.erase_closed_accounts, **erasure_tables)
    files = [
        str(path)
        for name in erasure.REPLICA_TABLES
        for path in Path(f"{store.root}/{name}").rglob("*.parquet")
    ]
    assert_same_rows(
        spark.read.schema("user_id long").parquet(*files), [(2,), (2,), (2,), (None,)]
    )
    assert (
        len(
            {
                Path(folder).parent
                for folder in store.snapshot().folders(
                    erasure.REPLICA_TABLES["activity_log"]
                )
            }
        )
        == 2
    )
    rerun_report_df = run(erasure.erase_closed_accounts, **erasure_tables)
    assert_same_rows(
        rerun_report_df,
        [
            ("activity_log", MONDAY, 3, 0, 3),
            ("activity_log", date(2024, 1, 3), 1, 0, 1),
        ],
    )


@pytest.mark.parametrize("earlier_run", ["stopped", "before the closure"])
def test_erasure_fails_until_files_from_earlier_run_are_deleted(
    spark, run, store, erasure_tables, earlier_run
):
    if earlier_run == "stopped":
        with stop_at_commit(2):
            run(erasure.erase_closed_accounts, **erasure_tables)
    else:
        run(erasure.erase_closed_accounts, **erasure_tables | {"account_changes": []})
    for _ in range(2):
        with pytest.raises(OutputValidationError, match="row_date=2024-01-02"):
            run(erasure.erase_closed_accounts, **erasure_tables)
    for folder in store.progress["pending_removal"]:
        shutil.rmtree(f"{store.root}/{folder}")
    run(erasure.erase_closed_accounts, **erasure_tables)
    on_disk_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{store.root}/activity_log"
    )
    assert_same_rows(on_disk_df.select("user_id").distinct(), [(2,), (None,)])
    assert_same_rows(
        store.read(erasure.REPLICA_TABLES["activity_log"]).select("event_id"),
        [(0,), (2,), (2,), (22,)],
    )


def test_erasure_rerun_processes_newly_arrived_rows(run, erasure_tables):
    run(erasure.erase_closed_accounts, **erasure_tables)
    erasure_tables["activity_log"] += [
        make_event(90 + user, time_at(days=2), user_id=user) for user in (1, 2)
    ]
    report_df = run(erasure.erase_closed_accounts, **erasure_tables)
    assert_same_rows(
        report_df,
        [
            ("activity_log", MONDAY, 3, 0, 3),
            ("activity_log", date(2024, 1, 3), 3, 1, 2),
        ],
    )
