"""Change tracking: upserts, validity periods (SCD Type 2) and snapshot diffs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.times import MIN_TIME_MICROS, to_epoch_micros
from tillwright.operators.ordered import (
    RunningAggregate,
    with_lags,
    with_running_aggregates,
)
from tillwright.operators.ranking import latest_per_key
from tillwright.sources.scratch import discard, materialize
from tillwright.sources.store import Snapshot, Table, Transaction


@dataclass(frozen=True)
class UpsertedTable(Table):
    """A merge-on-read output table with one row per key. Key columns must be non-null.

    An upsert writes only the changed rows, to ``<name>_revisions``, and readers take the latest per key. Revisions
    are compacted into the base table once they exceed the fraction ``max_revised`` of its rows, which keeps average
    write amplification low. In between, they are merged whenever they span more than ``max_folders`` folders.
    """

    key: tuple[str, ...] = ("id",)
    max_revised: float = 0.25
    max_folders: int = 32

    @property
    def revisions(self) -> Table:
        return Table(f"{self.name}_revisions", f"{self.schema}, revision bigint")

    def current_rows(self, snapshot: Snapshot, base_rows: DataFrame) -> DataFrame:
        return (
            self._revised(base_rows, snapshot.read(self.revisions))
            if snapshot.folders(self.revisions)
            else base_rows
        )

    def upsert(
        self,
        tx: Transaction,
        updates: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        on_change: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Merge ``updates`` into the table. ``deduplicate`` reduces any rows, existing or new, to one per key.

        ``on_change`` is called with the rows of the updated keys before and after the upsert.
        """
        updates = materialize(self.conform(deduplicate(updates)))
        matched_rows = (
            tx.read_folders(table).join(updates, [*self.key], "left_semi")
            for table in (self, self.revisions)
        )
        before = self._revised(*matched_rows)
        if on_change:
            before = materialize(before)
        after = deduplicate(before.unionByName(updates))

        revision, n_revised = tx.progress.get(self.revisions.name, (0, 0))
        n_revised += updates.count()
        if n_revised > self.max_revised * tx.read_folders(self).count():
            tx.replace(self, deduplicate(tx.read(self).unionByName(updates)))
            tx.clear(self.revisions)
            n_revised = 0
        else:
            tx.append(self.revisions, after.withColumn("revision", F.lit(revision)))
            if len(tx.folders(self.revisions)) > self.max_folders:
                tx.replace(
                    self.revisions,
                    latest_per_key(tx.read(self.revisions), self.key, ["revision"]),
                )
        tx.progress[self.revisions.name] = revision + 1, n_revised
        if on_change:
            on_change(before, after)
            discard(before)
        discard(updates)

    def _revised(self, base_rows: DataFrame, revisions: DataFrame) -> DataFrame:
        latest = latest_per_key(revisions, self.key, ["revision"]).drop("revision")
        return latest.unionByName(base_rows.join(revisions, [*self.key], "left_anti"))


def build_validity_periods(
    states: DataFrame, key: str, time: str, exists: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive states into SCD Type 2 periods in which it exists with unchanged attributes.

    ``states`` has one row per key and time; a null time marks the initial state. Returns
    the key, ``version`` starting at 1, the attributes, ``valid_from`` and the exclusive ``valid_to``.
    """
    sort_key = F.coalesce(to_epoch_micros(time), F.lit(MIN_TIME_MICROS))
    state = F.when(F.col(exists), F.struct(*attributes))
    lagged = with_lags(
        states.select(key, time, exists, *attributes),
        [key],
        sort_key,
        state,
        ["_before"],
    )
    transitions = lagged.filter(~state.eqNullSafe(F.col("_before")))
    aggregates = {
        "version": RunningAggregate(F.sum, F.col(exists).cast("long")),
        "valid_to": RunningAggregate(F.min, F.col(time), ties=False, reverse=True),
    }
    periods = with_running_aggregates(transitions, [key], sort_key, aggregates).filter(
        F.col(exists)
    )
    return periods.select(
        key, "version", *attributes, F.col(time).alias("valid_from"), "valid_to"
    )


def diff_consecutive_snapshots(snapshots: DataFrame, snapshot_date: str) -> DataFrame:
    """Find the rows added and removed between consecutive snapshots of a table without a primary key.

    Returns the newer date, the other columns, ``change`` and ``n_rows``. Duplicate rows each count, and
    comparison is null-safe. Every row counts +1 in its own snapshot and -1 in the next, so all snapshots
    are compared in one aggregation.
    """
    value_columns = [name for name in snapshots.columns if name != snapshot_date]
    # One row per date, which is small enough for an unpartitioned window and a broadcast join.
    date_window = Window.orderBy(snapshot_date)
    date_unless_first = F.when(
        F.lag(snapshot_date).over(date_window).isNotNull(), F.col(snapshot_date)
    )
    signed_dates = (
        snapshots.select(snapshot_date)
        .distinct()
        .select(
            snapshot_date,
            date_unless_first.alias("_credit"),
            F.lead(snapshot_date).over(date_window).alias("_debit"),
        )
        .select(
            snapshot_date,
            F.expr("stack(2, _credit, 1, _debit, -1) AS (_posted, _sign)"),
        )
        .dropna(subset=["_posted"])
    )
    net_change = F.col("_balance")
    return (
        snapshots.join(F.broadcast(signed_dates), snapshot_date)
        .groupBy("_posted", *value_columns)
        .agg(F.sum("_sign").alias("_balance"))
        .filter(net_change != 0)
        .select(
            F.col("_posted").alias(snapshot_date),
            *value_columns,
            F.when(net_change > 0, "added").otherwise("removed").alias("change"),
            F.abs(net_change).alias("n_rows"),
        )
    )
