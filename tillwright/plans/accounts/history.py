"""Account history (SCD Type 2) and point-in-time lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import truncate_to_week
from tillwright.operators.changes import UpsertedTable, build_validity_periods
from tillwright.operators.joins import asof_join, lookup_join
from tillwright.operators.ranking import latest_per_key
from tillwright.plans.accounts.current import changes_to_states, snapshot_to_states
from tillwright.plans.shop import purchase_totals, get_purchases
from tillwright.sources.scratch import materialize, temporary_steps
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import read_table

TRACKED_COLUMNS = ("tier", "country")

# A late-arriving change can turn a no-op state into a period boundary, so all states are retained.
STATES = Table(
    "account_states",
    "user_id bigint, changed_at timestamp_ntz, change_id bigint, has_account boolean, tier string, country string",
)
# A late-arriving change can also merge periods. The obsolete versions are soft-deleted (is_live is false).
HISTORY = UpsertedTable(
    "account_history",
    """user_id bigint, version bigint, tier string, country string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, is_current boolean, load bigint, is_live boolean""",
    key=("user_id", "version"),
)


def _read_account_states(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts, changes = (
        read_table(spark, data_dir, name) for name in ("accounts", "account_changes")
    )
    return (
        snapshot_to_states(accounts)
        .drop("email")
        .union(changes_to_states(changes).drop("email").distinct())
    )


def _build_validity_periods(states: DataFrame) -> DataFrame:
    deduped = latest_per_key(states, ["user_id", "changed_at"], ["change_id"])
    periods = build_validity_periods(
        deduped, "user_id", "changed_at", "has_account", TRACKED_COLUMNS
    )
    return periods.withColumns(
        {"is_current": F.col("valid_to").isNull(), "is_live": F.lit(True)}
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, HISTORY.key, ["load", "is_live"])


@temporary_steps()
def update_history(store: TableStore, states: DataFrame) -> None:
    """Ingest the states not yet in the store, and rebuild validity periods for the affected users only."""
    incoming = states.alias("new")
    existing = store.read(STATES).alias("known")
    join_condition = F.expr(
        "new.user_id = known.user_id AND new.change_id <=> known.change_id"
    )
    new_states = materialize(incoming.join(existing, join_condition, "left_anti"))
    if new_states.isEmpty():
        return
    affected_users = new_states.select("user_id").distinct()
    with store.transaction() as tx:
        load_id = tx.progress["load"] = tx.progress.get("load", 0) + 1
        if load_id == 1:
            tx.replace(
                HISTORY,
                _build_validity_periods(new_states).withColumn("load", F.lit(load_id)),
            )
        else:
            periods = _build_validity_periods(
                lookup_join(
                    existing, affected_users, "user_id", "left_semi"
                ).unionByName(new_states)
            )
            live_versions = lookup_join(
                tx.read(HISTORY).filter("is_live"),
                affected_users,
                "user_id",
                "left_semi",
            )
            tombstones = live_versions.select(
                *HISTORY.key, F.lit(False).alias("is_live")
            )
            updates = periods.unionByName(tombstones, allowMissingColumns=True)
            HISTORY.upsert(
                tx, updates.withColumn("load", F.lit(load_id)), _get_latest_versions
            )
        tx.append(STATES, new_states)


def build_account_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and persist the SCD Type 2 history of each account's tier and country from the snapshot and change feed.

    Subsequent runs correct the validity periods of users with new changes, however late those changes arrive.
    """
    store = TableStore(spark, output_dir)
    update_history(store, _read_account_states(spark, data_dir))
    return store.read(HISTORY).filter("is_live").drop("load", "is_live")


def revenue_by_tier_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly revenue by each buyer's account tier at the time of purchase."""
    activity = read_table(spark, data_dir, "activity_log")
    purchases = get_purchases(activity.filter(F.col("ts").isNotNull()), "user_id", "ts")
    states = _read_account_states(spark, data_dir)
    return (
        asof_join(
            purchases,
            states,
            ["user_id"],
            "ts",
            "changed_at",
            prefer=F.col("change_id"),
        )
        .groupBy(
            truncate_to_week("ts").alias("week_start"),
            F.coalesce("match.has_account", F.lit(False)).alias("has_account"),
            F.col("match.tier").alias("tier"),
        )
        .agg(*purchase_totals())
    )
