"""Erasure of activity data for users who closed their account."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.errors import OutputValidationError
from tillwright.operators.joins import lookup_join
from tillwright.plans.accounts.current import changes_to_states, deciding_states
from tillwright.sources.arrivals import refresh_replica
from tillwright.sources.schemas import SCHEMAS
from tillwright.sources.scratch import discard, materialize
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import read_table, create_small_dataframe

# Tables that contain personal activity, mapped to the column their partition date is derived from.
DATE_SOURCE_COLUMNS = {"activity_log": "received_at", "device_logins": "login_at"}
REPLICA_TABLES = {
    name: Table(name, f"{SCHEMAS[name]}, row_date date", partition_by="row_date")
    for name in DATE_SOURCE_COLUMNS
}

_REPORT_SCHEMA = "table_name string, row_date date, n_before bigint, n_deleted bigint, n_after bigint"


def get_deleted_users(changes: DataFrame) -> DataFrame:
    """Return the ``user_id`` of every user whose latest change is a delete."""
    states = changes_to_states(changes).select(
        "user_id", "changed_at", "change_id", "has_account"
    )
    return deciding_states(states).filter(~F.col("has_account")).select("user_id")


def _count_rows_by_date(df: DataFrame, users: DataFrame) -> dict:
    """Map each date to its total row count and the number of rows that belong to ``users``."""
    flagged = lookup_join(
        df, users.withColumn("is_listed", F.lit(True)), "user_id", "left"
    )
    counts = flagged.groupBy("row_date").agg(F.count("*"), F.count("is_listed"))
    return {
        row_date: (n_rows, n_matched)
        for row_date, n_rows, n_matched in counts.collect()
    }


def erase_users(store: TableStore, table: Table, users: DataFrame) -> DataFrame:
    """Delete the rows of ``users`` from a stored table, and report the counts per date.

    Only the affected date partitions are rewritten. They are read back and validated before the commit.
    """
    with store.transaction() as tx:
        counts_before = _count_rows_by_date(tx.read(table), users)
        remaining = {
            row_date: n_rows - n_matched
            for row_date, (n_rows, n_matched) in counts_before.items()
            if n_matched
        }
        if remaining:
            tx.replace(
                table,
                lookup_join(tx.read(table, remaining), users, "user_id", "left_anti"),
                remaining,
            )
            expected = {
                row_date: (n_rows, 0)
                for row_date, n_rows in remaining.items()
                if n_rows
            }
            if _count_rows_by_date(tx.read(table, remaining), users) != expected:
                raise OutputValidationError(
                    f"the rewritten dates of '{table.name}' do not hold just the rows that should stay"
                )
    report = [
        (table.name, day, n_rows, n_matched, n_rows - n_matched)
        for day, (n_rows, n_matched) in counts_before.items()
    ]
    return create_small_dataframe(store.spark, report, _REPORT_SCHEMA)


def _purge_and_find_residual_folders(
    store: TableStore, table: Table, users: DataFrame
) -> list[str]:
    """Purge the superseded folders written by this run, and return any others that may contain rows of ``users``."""
    stale_folders = store.purge(table)
    # Files from an interrupted write are unreadable, so they cannot be verified as free of these users' rows.
    incomplete = [folder for folder in stale_folders if folder.endswith("/_temporary")]
    if not (
        readable_paths := [
            f"{store.root}/{folder}"
            for folder in stale_folders
            if folder not in incomplete
        ]
    ):
        return incomplete
    stale_df = (
        store.spark.read.schema("user_id bigint")
        .option("recursiveFileLookup", True)
        .parquet(*readable_paths)
    )
    folder = F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+/[^/]+)/[^/]+$", 1)
    residual_df = lookup_join(
        stale_df.withColumn("folder", folder), users, "user_id", "left_semi"
    )
    return incomplete + sorted(
        row.folder for row in residual_df.select("folder").distinct().collect()
    )


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete all stored activity and logins of users who closed their account, and report the row counts.

    Each run first refreshes the replicas of both tables; the source tables are never modified.

    The job succeeds only if no replica file contains a deleted user's rows. It never removes files
    written by an earlier run. If such files contain those rows, it drops them from the tables, records
    their folders as ``pending_removal`` and raises OutputValidationError. Remove the folders and rerun.
    """
    deleted_users = materialize(
        get_deleted_users(read_table(spark, data_dir, "account_changes"))
    )
    store = TableStore(spark, output_dir)
    reports, pending_removal = [], []
    for name, table in REPLICA_TABLES.items():
        refresh_replica(
            store,
            table,
            read_table(spark, data_dir, name),
            DATE_SOURCE_COLUMNS[name],
            "user_id",
            "device_id",
        )
        reports.append(erase_users(store, table, deleted_users))
        pending_removal += _purge_and_find_residual_folders(store, table, deleted_users)
    discard(deleted_users)
    with store.transaction() as tx:
        tx.progress["pending_removal"] = pending_removal
    if pending_removal:
        raise OutputValidationError(
            f"closed users' rows remain until these are removed from {store.root}: {', '.join(pending_removal)}"
        )
    return reduce(DataFrame.union, reports)
