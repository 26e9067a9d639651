"""Incremental ingestion of the order system's CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.text import cast_if_matches, csv_fields
from tillwright.operators.changes import UpsertedTable
from tillwright.operators.joins import lookup_join
from tillwright.operators.ranking import latest_per_key
from tillwright.sources.arrivals import compute_load_boundaries
from tillwright.sources.scratch import discard, materialize
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import read_table

# CSV fields in file order, each mapped to (validation regex, data type, required).
FIELDS = {
    "order_id": (r"\d{1,18}", "bigint", True),
    "user_id": (r"\d{1,18}", "bigint", False),
    "order_date": (r"(?!0000)\d{4}-\d\d-\d\d", "date", True),
    "status": (r"(?i)open|paid|shipped|cancelled", "string", True),
    "total": (r"\d{1,10}(\.\d\d?)?", "decimal(12,2)", True),
    "note": (r"(?s).*", "string", False),
}
HEADER = ",".join(FIELDS)

ORDERS = UpsertedTable(
    "orders",
    """order_id bigint, user_id bigint, order_date date, status string, total decimal(12,2), note string,
    n_versions bigint, exported_at timestamp_ntz, line_id bigint""",
    key=("order_id",),
)
REJECTS = Table(
    "rejected_lines", "line_id bigint, file_name string, raw_line string, reason string"
)
LOADED_FILES = Table("loaded_order_files", "file_name string, n_lines bigint")


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into the typed ``FIELDS`` and a rejection ``reason``, which is null for valid lines."""
    line, fields = F.col("raw_line"), F.col("fields")
    reason = (
        F.when(line == HEADER, "header")
        .when(line.isNull(), "null_line")
        .when(fields.isNull(), "bad_quoting")
        .when(F.size(fields) != len(FIELDS), "wrong_field_count")
    )
    typed_cols = {}
    for position, (name, (pattern, data_type, required)) in enumerate(FIELDS.items()):
        raw_value = F.get(fields, position)
        typed_cols[name] = cast_if_matches(raw_value, pattern, data_type)
        reason = reason.when(
            F.col(name).isNull() & (raw_value.isNotNull() | F.lit(required)),
            f"bad_{name}",
        )
    typed = lines.withColumn("fields", csv_fields(line)).withColumns(typed_cols)
    return typed.withColumns({"reason": reason, "status": F.lower("status")}).drop(
        "fields"
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(
        versions,
        ["order_id"],
        ["exported_at", "line_id"],
        n_versions=F.sum("n_versions"),
    )


def load_order_files(store: TableStore, lines: DataFrame) -> None:
    """Upsert the orders in ``lines`` in one commit, skipping files that have already been loaded.

    Each stored order keeps its export timestamp, so files can be loaded in any order.
    """
    reason = F.col("reason")
    with store.transaction() as tx:
        parsed = parse_order_lines(
            lookup_join(lines, tx.read(LOADED_FILES), "file_name", "left_anti")
        )
        parsed = materialize(
            parsed.withColumn("raw_line", F.when(reason.isNotNull(), F.col("raw_line")))
        )
        valid = parsed.filter(reason.isNull()).select(
            *FIELDS, F.lit(1).alias("n_versions"), "exported_at", "line_id"
        )
        ORDERS.upsert(tx, valid, _get_latest_versions)
        tx.append(REJECTS, parsed.filter(reason != "header"))
        tx.append(
            LOADED_FILES, parsed.groupBy("file_name").agg(F.count("*").alias("n_lines"))
        )
    discard(parsed)


def load_order_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Load CSV order exports, reject invalid lines and keep the latest version of each order.

    Files are committed in ``n_loads`` batches, so an interrupted run loses only the current batch.
    """
    lines = read_table(spark, data_dir, "order_exports")
    store = TableStore(spark, output_dir)
    pending_files = (
        lines.select("file_name")
        .distinct()
        .join(store.read(LOADED_FILES), "file_name", "left_anti")
    )
    file_hash = F.hash("file_name")
    for upper_bound in compute_load_boundaries(pending_files, file_hash, n_loads):
        load_order_files(store, lines.filter(file_hash <= upper_bound))
    return store.read(ORDERS).select(*FIELDS, "n_versions")
