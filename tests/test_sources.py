"""Tests for input validation, the shared scratch directory and the output table store."""

from contextlib import ExitStack
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows
from tillwright.errors import CommitConflictError, InputError, JobError
from tillwright.session import session_settings
from tillwright.sources.buckets import BucketedFolder
from tillwright.sources.files import Location
from tillwright.sources.scratch import (
    IterationCheckpointer,
    leaves_only_its_result,
    materialize,
    get_scratch_folder,
    temporary_steps,
)
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import read_table, create_small_dataframe

DAYS_TABLE = Table("days", "day date, n bigint", partition_by="day")
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def write_days(store, rows, partitions=None):
    with store.transaction() as tx:
        tx.replace(
            DAYS_TABLE,
            create_small_dataframe(store.spark, rows, DAYS_TABLE.schema),
            partitions,
        )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="table 'region' is missing"):
        read_table(spark, str(tmp_path), "region")


def test_empty_directory_error_includes_table_name(spark, tmp_path):
    (tmp_path / "region.parquet").mkdir()
    with pytest.raises(InputError, match="table 'region' .* cannot be read"):
        read_table(spark, str(tmp_path), "region")


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    spark.sql("SELECT 'one' AS r_regionkey").write.parquet(f"{tmp_path}/region.parquet")
    with pytest.raises(
        InputError, match="'r_regionkey' is string, not int; column 'r_name' is missing"
    ):
        read_table(spark, str(tmp_path), "region")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_steps_deletes_only_files_written_in_scope(spark):
    def files_exist(df):
        return all(Location(spark, file).exists() for file in df.inputFiles())

    outer_df = materialize(spark.range(3))
    with temporary_steps():
        scoped_df = materialize(outer_df)
        assert files_exist(scoped_df)
    assert files_exist(outer_df) and not files_exist(scoped_df)


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(get_scratch_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_scratch_folder(make_stub_session("yarn"))


def test_session_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError):
        with session_settings(
            spark,
            {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"},
        ):
            raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_overlapping_session_settings_can_exit_in_any_order(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    first_scope = ExitStack()
    second_scope = ExitStack()
    first_scope.enter_context(session_settings(spark, {conf_key: "3"}))
    second_scope.enter_context(session_settings(spark, {conf_key: "5"}))
    first_scope.close()
    assert spark.conf.get(conf_key) == "5"
    second_scope.close()
    assert spark.conf.get(conf_key) == original_value


def test_partition_overwrite_replaces_or_clears_only_target_partitions(store):
    write_days(store, [(MONDAY, 1), (TUESDAY, 2), (None, 3)])
    monday_files = store.read(DAYS_TABLE, [MONDAY]).inputFiles()
    write_days(store, [(None, 4)], [TUESDAY, None])
    assert_same_rows(store.read(DAYS_TABLE), [(MONDAY, 1), (None, 4)])
    assert store.read(DAYS_TABLE, [MONDAY]).inputFiles() == monday_files
    with pytest.raises(ValueError, match="outside the partitions"):
        write_days(store, [(MONDAY, 5)], [TUESDAY])


def test_aborted_transaction_rolls_back_data_and_progress(store):
    write_days(store, [(MONDAY, 1)])
    with pytest.raises(InterruptedError), store.transaction() as tx:
        tx.append(
            DAYS_TABLE,
            create_small_dataframe(store.spark, [(MONDAY, 2)], DAYS_TABLE.schema),
        )
        tx.progress["step"] = 1
        assert tx.read(DAYS_TABLE).count() == 2
        raise InterruptedError
    assert_same_rows(store.read(DAYS_TABLE), [(MONDAY, 1)])
    assert store.progress == {}


def test_concurrent_write_raises_commit_conflict(spark, store):
    with pytest.raises(CommitConflictError), store.transaction():
        write_days(TableStore(spark, str(store.root)), [(MONDAY, 1)])
    assert_same_rows(store.read(DAYS_TABLE), [(MONDAY, 1)])


def test_new_reader_sees_latest_commit(spark, store):
    for step in range(21):
        with store.transaction() as tx:
            tx.progress["step"] = step
        assert TableStore(spark, str(store.root)).progress == {"step": step}


def test_purge_deletes_only_superseded_folders_from_current_run(spark, store):
    write_days(store, [(MONDAY, 1)])
    previous_run_folders = store.snapshot().folders(DAYS_TABLE)
    reopened_store = TableStore(spark, str(store.root))
    write_days(reopened_store, [(MONDAY, 2)])
    write_days(reopened_store, [(MONDAY, 3)])
    assert len(reopened_store.superseded_folders(DAYS_TABLE)) == 2
    assert (
        reopened_store.purge(DAYS_TABLE)
        == reopened_store.superseded_folders(DAYS_TABLE)
        == previous_run_folders
    )
    assert_same_rows(reopened_store.read(DAYS_TABLE), [(MONDAY, 3)])


def test_bucketed_folders_are_merged_without_a_shuffle(spark, tmp_path, capsys):
    folders = [
        BucketedFolder(Location(spark, tmp_path / name), "id bigint", ["id"], 3)
        for name in "ab"
    ]
    for folder in folders:
        folder.write(spark.range(100))
    merged_df = folders[0].read().union(folders[1].read()).groupBy("id").count()
    assert_same_rows(merged_df, [(n, 2) for n in range(100)])
    merged_df.explain()
    assert "Exchange" not in capsys.readouterr().out and not spark.catalog.listTables()


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    first_files = first_df.inputFiles()
    second_df = checkpointer.store(first_df.filter("id > 0"))
    assert second_df.count() == 2 and not any(
        Location(spark, file).exists() for file in first_files
    )


def test_decorated_operator_cleans_up_intermediate_results(spark):
    existing_paths = set(Path(get_scratch_folder(spark)).iterdir())
    result_df = leaves_only_its_result(
        lambda: materialize(materialize(spark.range(3)))
    )()
    assert (
        result_df.count() == 3
        and len(set(Path(get_scratch_folder(spark)).iterdir()) - existing_paths) == 1
    )
