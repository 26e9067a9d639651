"""The current state of every account, built from the initial snapshot and the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.changes import UpsertedTable
from tillwright.operators.ranking import latest_per_key
from tillwright.sources.arrivals import load_new_arrivals
from tillwright.sources.store import TableStore, Transaction
from tillwright.sources.tables import read_table

# Deleted accounts keep a tombstone with null details, so a late-arriving older change cannot restore them.
ACCOUNTS = UpsertedTable(
    "accounts",
    """user_id bigint, changed_at timestamp_ntz, change_id bigint, has_account boolean,
    tier string, country string, email string""",
    key=("user_id",),
)
DETAIL_COLUMNS = ("tier", "country", "email")


def snapshot_to_states(accounts: DataFrame) -> DataFrame:
    """Convert snapshot rows to account states. Their null ``changed_at`` sorts before every change."""
    return accounts.select(
        "user_id",
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"),
        F.lit(True).alias("has_account"),
        *DETAIL_COLUMNS,
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert changes to account states: a tombstone for a delete ('D'), otherwise the change's values."""
    has_account = F.col("op") != "D"
    detail_cols = (
        F.when(has_account, F.col(name)).alias(name) for name in DETAIL_COLUMNS
    )
    return changes.select(
        "user_id",
        "changed_at",
        "change_id",
        has_account.alias("has_account"),
        *detail_cols,
    )


def deciding_states(states: DataFrame) -> DataFrame:
    """Return each user's latest state by ``changed_at``, breaking ties by highest ``change_id``."""
    return latest_per_key(states, ["user_id"], ["changed_at", "change_id"])


def initialize_accounts(tx: Transaction, accounts: DataFrame) -> None:
    """Load the initial snapshot into the accounts table."""
    tx.replace(ACCOUNTS, snapshot_to_states(accounts))
    tx.progress["started"] = True


def apply_changes(tx: Transaction, changes: DataFrame) -> None:
    """Upsert changes into the accounts table. Idempotent, and independent of ordering and batching."""
    ACCOUNTS.upsert(tx, changes_to_states(changes), deciding_states)


def merge_account_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the stored accounts table.

    Each load is one commit. Subsequent runs ingest any unprocessed changes, regardless of arrival time.
    """
    accounts, changes = (
        read_table(spark, data_dir, name) for name in ("accounts", "account_changes")
    )
    store = TableStore(spark, output_dir)
    if not store.progress.get("started"):
        with store.transaction() as tx:
            initialize_accounts(tx, accounts)
    load_new_arrivals(store, changes, "change_id", apply_changes, n_loads)
    audit_cols = F.col("change_id").alias("last_change_id"), F.col("changed_at").alias(
        "updated_at"
    )
    return (
        store.read(ACCOUNTS)
        .filter("has_account")
        .select("user_id", *DETAIL_COLUMNS, *audit_cols)
    )
