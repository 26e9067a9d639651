"""Data quality gate between the raw event log and downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import truncate_to_date
from tillwright.operators.joins import lookup_join
from tillwright.operators.profile import find_orphaned_keys
from tillwright.sources.schemas import SCHEMAS
from tillwright.sources.scratch import materialize
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import read_table

RULES = ("incomplete", "future", "unknown_product")

RELEASED = Table(
    "released_events",
    f"{SCHEMAS['activity_log']}, batch_date date",
    partition_by="batch_date",
)
QUARANTINE = Table(
    "quarantined_events",
    f"{SCHEMAS['activity_log']}, batch_date date, broken_rules array<string>",
)
REPORT = Table(
    "batch_report",
    """batch_date date, n_rows bigint, n_events bigint, n_incomplete bigint, n_future bigint,
    n_unknown_product bigint, n_bad bigint, passed boolean""",
)


def with_rule_flags(activity: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``batch_date``, a violation flag for each of ``RULES``, and ``is_bad`` for rows that violate any rule."""
    # The orphaned product ids are usually few enough to broadcast even when the catalogue is too large.
    orphaned_keys = materialize(
        find_orphaned_keys(activity, "product_id", products.select("product_id"))
    )
    flags = {
        "incomplete": F.col("ts").isNull() | F.col("event_type").isNull(),
        "future": F.col("ts").isNotNull() & (F.col("ts") > F.col("received_at")),
        "unknown_product": F.col("n_rows").isNotNull(),
    }
    flagged = (
        lookup_join(activity, orphaned_keys, "product_id", "left")
        .withColumns(flags)
        .drop("n_rows")
    )
    return flagged.withColumns(
        {"batch_date": truncate_to_date("received_at"), "is_bad": F.greatest(*RULES)}
    )


def build_batch_report(flagged: DataFrame, max_bad_percent: int) -> DataFrame:
    """Count rows, events and violations per batch. A batch passes with at most ``max_bad_percent`` invalid events."""
    events = flagged.groupBy("event_id", "batch_date", *RULES, "is_bad").agg(
        F.count("*").alias("n_rows")
    )
    counts = events.groupBy("batch_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_events"),
        *(F.count_if(rule).alias(f"n_{rule}") for rule in RULES),
        F.count_if("is_bad").alias("n_bad"),
    )
    return counts.withColumn(
        "passed", F.col("n_bad") * 100 <= F.col("n_events") * max_bad_percent
    )


def validate_activity_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bad_percent: int = 5,
) -> DataFrame:
    """Validate each daily batch against the quality rules, and release the valid events of passing batches.

    Invalid events are quarantined with the rules they violate. A batch that exceeds ``max_bad_percent``
    releases nothing, as its other events are suspect too. Returns the stored report.
    """
    activity, products = (
        read_table(spark, data_dir, name) for name in ("activity_log", "products")
    )
    flagged = with_rule_flags(activity, products)
    violated_rules = F.array_compact(
        F.array(*(F.when(F.col(rule), rule) for rule in RULES))
    )
    store = TableStore(spark, output_dir)
    with store.transaction() as tx:
        tx.replace(REPORT, build_batch_report(flagged, max_bad_percent))
        passed_batches = tx.read(REPORT).filter("passed")
        tx.replace(
            RELEASED,
            flagged.filter(~F.col("is_bad"))
            .join(passed_batches, "batch_date", "left_semi")
            .distinct(),
        )
        tx.replace(
            QUARANTINE,
            flagged.filter("is_bad")
            .distinct()
            .withColumn("broken_rules", violated_rules),
        )
    return store.read(REPORT)
