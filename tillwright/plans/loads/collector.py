"""Incremental ingestion of the collector's JSON lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions import strict_json as json
from tillwright.functions.times import truncate_to_date
from tillwright.operators.joins import lookup_join
from tillwright.sources.scratch import materialize, temporary_steps
from tillwright.sources.store import Table, TableStore, Transaction
from tillwright.sources.tables import read_table

EVENTS = Table(
    "collected_events",
    """line_id bigint, event_id bigint, ts timestamp_ntz, user_id bigint, event_type string,
    amount decimal(12,2), os string, event_date date""",
    partition_by="event_date",
)
RETRIES = Table("retried_lines", "line_id bigint, event_id bigint")
QUARANTINE = Table(
    "quarantined_lines",
    "line_id bigint, file_name string, raw_line string, status string",
)
LOADED_FILES = Table("loaded_collector_files", "file_name string, n_lines bigint")

_EVENT_COLUMNS = ("event_id", "ts", "user_id", "event_type", "amount", "os")


def parse_collector_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed event columns and a ``status``: 'malformed', 'bad_id', 'bad_ts' or 'ok'.

    ``event_id`` and ``ts`` are required. Any other field that is missing or of the wrong type is null.
    """
    record = F.col("record")
    field_names = ("event_id", "ts", "user_id", "event_type", "amount", "context")
    raw = lines.withColumn("record", json.parse_members(F.col("raw_line")))
    raw = raw.withColumns(
        {
            "is_object": record.isNotNull(),
            **{name: json.get_member(record, name) for name in field_names},
        }
    )
    raw = raw.withColumn("context", json.as_object(F.col("context")))
    typed = raw.withColumns(
        {
            "event_id": json.as_long(F.col("event_id")),
            "ts": json.as_utc_timestamp(F.col("ts")),
            "user_id": json.as_long(F.col("user_id")),
            "event_type": F.lower(F.trim(json.as_string(F.col("event_type")))),
            "amount": json.as_money(F.col("amount")),
            "os": json.as_string(json.get_member(F.col("context"), "os")),
        }
    )
    status = (
        F.when(~F.col("is_object"), "malformed")
        .when(F.col("event_id").isNull(), "bad_id")
        .when(F.col("ts").isNull(), "bad_ts")
        .otherwise("ok")
    )
    return typed.select(*lines.columns, status.alias("status"), *_EVENT_COLUMNS)


@temporary_steps()
def load_collector_files(store: TableStore, lines: DataFrame) -> None:
    """Load ``lines`` in one commit, skipping files that have already been loaded."""
    is_ok = F.col("status") == "ok"
    with store.transaction() as tx:
        new_lines = lookup_join(lines, tx.read(LOADED_FILES), "file_name", "left_anti")
        parsed = parse_collector_lines(new_lines)
        parsed = materialize(
            parsed.withColumn("raw_line", F.when(~is_ok, F.col("raw_line")))
        )
        if parsed.isEmpty():
            return
        _upsert_events(
            tx,
            parsed.filter(is_ok).select(
                "line_id", *_EVENT_COLUMNS, truncate_to_date("ts").alias("event_date")
            ),
        )
        tx.append(QUARANTINE, parsed.filter(~is_ok))
        tx.append(
            LOADED_FILES, parsed.groupBy("file_name").agg(F.count("*").alias("n_lines"))
        )


def _upsert_events(tx: Transaction, valid_events: DataFrame) -> None:
    """Upsert events, keeping the lowest ``line_id`` per ``event_id`` even if an earlier load stored a higher one."""
    candidates = valid_events.select("line_id", "event_id")
    existing = tx.read(EVENTS).select("line_id", "event_id", "event_date")
    existing = existing.join(
        candidates.select("event_id").distinct(), "event_id", "left_semi"
    )
    # Only existing rows have an event_date here, which identifies the partitions to rewrite without another scan.
    candidates = candidates.unionByName(existing, allowMissingColumns=True)
    first_line_ids = (
        candidates.groupBy("event_id")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id")
    )
    duplicates = materialize(candidates.join(first_line_ids, "line_id", "left_anti"))

    if tx.folders(EVENTS) and (
        affected_dates := EVENTS.partitions_of(duplicates.dropna())
    ):
        tx.replace(
            EVENTS,
            tx.read(EVENTS, affected_dates).join(duplicates, "line_id", "left_anti"),
            affected_dates,
        )
    tx.append(EVENTS, valid_events.join(duplicates, "line_id", "left_anti"))
    tx.append(RETRIES, duplicates)


def read_line_outcomes(store: TableStore) -> DataFrame:
    """Return the status of every loaded line; event columns are populated only for 'ok' lines."""
    snapshot = store.snapshot()
    events = snapshot.read(EVENTS).select(
        "line_id", F.lit("ok").alias("status"), *_EVENT_COLUMNS
    )
    retries = snapshot.read(RETRIES).select(
        "line_id", F.lit("duplicate").alias("status")
    )
    invalid = snapshot.read(QUARANTINE).select("line_id", "status")
    return events.unionByName(retries.union(invalid), allowMissingColumns=True)


def ingest_collector_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw JSON events into a typed, date-partitioned table, deduplicate retries and quarantine invalid lines."""
    store = TableStore(spark, output_dir)
    load_collector_files(store, read_table(spark, data_dir, "collector_lines"))
    return read_line_outcomes(store)
