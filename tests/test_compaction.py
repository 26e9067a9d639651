"""Tests that compaction preserves every row and writes sorted, evenly sized files."""

import math

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    time_at,
    make_event,
    run_sql,
    stop_at_commit,
    write_tables,
)
from tillwright.errors import OutputValidationError
from tillwright.plans.loads import compaction
from tillwright.plans.loads.compaction import (
    COMPACTED,
    compact_activity_files,
    read_user_events,
)


@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
def test_each_file_contains_contiguous_sorted_key_range(
    spark, data_dirs, store, tables
):
    ranges = sorted(
        compact_activity_files(spark, data_dirs[tables], str(store.root)).collect()
    )
    keys = run_sql(
        data_dirs[tables],
        "SELECT user_id, event_id FROM activity_log ORDER BY 1 NULLS FIRST, 2",
    )
    target_rows = math.ceil(len(keys) / 16)
    for expected_file_no, (file_no, *bounds, n_rows) in enumerate(ranges, 1):
        (file,) = store.read(COMPACTED, [file_no]).inputFiles()
        stored = pq.read_table(file, columns=["user_id", "event_id"], partitioning=None)
        file_keys, keys = keys[:n_rows], keys[n_rows:]
        assert (
            list(zip(*stored.to_pydict().values(), strict=True)) == file_keys
            and file_keys[-1:] != keys[:1]
        )
        assert (file_no, *bounds) == (expected_file_no, *file_keys[0], *file_keys[-1])
        assert tables == "awkward" or (
            n_rows <= 2 * target_rows and (n_rows >= target_rows / 2 or not keys)
        )
    assert not keys


def test_rerun_after_crash_preserves_rows_and_lookups_prune_files(
    spark, store, tmp_path
):
    events = [
        make_event(n, time_at(days=n % 3), user_id=n // 10 or None, url=f"/{n}")
        for n in range(60)
    ]
    data_dir = write_tables(
        tmp_path / "input", activity_log=[*events, *[events[30]] * 20]
    )
    compact_activity_files(spark, data_dir, str(store.root), target_rows=40)
    with stop_at_commit(1):
        compact_activity_files(spark, data_dir, str(store.root), target_rows=5)
    assert store.read(COMPACTED).count() == 80
    compact_activity_files(spark, data_dir, str(store.root), target_rows=5)
    assert_same_rows(
        store.read(COMPACTED).drop("file_no"), run_sql(data_dir, "FROM activity_log")
    )
    for user_id, start in [(None, 0), (2, 20)]:
        assert_same_rows(
            read_user_events(store, user_id).select("event_id"),
            [(n,) for n in range(start, start + 10)],
        )
        assert len(read_user_events(store, user_id).inputFiles()) == 2


def test_duplicates_spanning_file_boundary_do_not_create_small_files(spark, tmp_path):
    events = [make_event(n, time_at(0)) for n in [*range(32), *[9] * 8]]
    ranges_df = compact_activity_files(
        spark, write_tables(tmp_path, activity_log=events), target_rows=10
    )
    assert_same_rows(ranges_df.select("file_no", "n_rows"), [(1, 18), (2, 12), (3, 10)])


def test_output_missing_duplicate_row_is_not_published(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "explode_range", lambda df, *_: df)
    data_dir = write_tables(
        tmp_path / "input", activity_log=[make_event(1, time_at(0))] * 2
    )
    with pytest.raises(OutputValidationError):
        compact_activity_files(spark, data_dir, str(store.root))
    assert store.read(COMPACTED).isEmpty()
