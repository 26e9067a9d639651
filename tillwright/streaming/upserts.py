"""Aggregate tables updated incrementally from a stream, regardless of how late rows arrive.

No watermark could finalize these aggregates, so they are stored in tables rather than in streaming state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import truncate_to_date, truncate_to_month
from tillwright.operators.joins import lookup_join
from tillwright.plans.accounts.current import (
    ACCOUNTS,
    changes_to_states,
    deciding_states,
    initialize_accounts,
)
from tillwright.plans.shop import is_purchase
from tillwright.sources.store import Table, TableStore, Transaction
from tillwright.sources.tables import read_table
from tillwright.streaming.events import PAYLOAD_COLUMNS, deduplicate_stream
from tillwright.streaming.feeds import open_feed
from tillwright.streaming.sinks import commit_each_batch

CATEGORY_REVENUE = Table(
    "category_revenue",
    """event_date date, category_id bigint, category_title string, n_purchases bigint,
    revenue decimal(28,2), event_month date""",
    partition_by="event_month",
)
ACCOUNT_COUNTS = Table(
    "account_counts", "tier string, country string, n_accounts bigint"
)


def get_timestamped_purchases(stream: DataFrame) -> DataFrame:
    """Return deduplicated purchases with a non-null timestamp."""
    return deduplicate_stream(
        stream, is_purchase() & F.col("ts").isNotNull(), "ts", "product_id", "amount"
    )


def add_category_revenue(
    tx: Transaction, purchases: DataFrame, products: DataFrame, categories: DataFrame
) -> None:
    """Add purchases to the stored totals per day and category, overwriting the affected month partitions."""
    # Pre-aggregate by product to avoid hot keys in the lookup join.
    product_totals = purchases.groupBy(
        truncate_to_date("ts").alias("event_date"), "product_id"
    ).agg(
        F.count("*").alias("n_purchases"),
        F.zeroifnull(F.sum("amount")).alias("revenue"),
    )
    increments = lookup_join(
        product_totals,
        products.select("product_id", "category_id"),
        "product_id",
        "left",
    )
    months = CATEGORY_REVENUE.partitions_of(
        purchases.withColumn("event_month", truncate_to_month("ts"))
    )
    totals = (
        tx.read(CATEGORY_REVENUE, months)
        .unionByName(increments, allowMissingColumns=True)
        .groupBy("event_date", "category_id")
        .agg(
            F.sum("n_purchases").alias("n_purchases"), F.sum("revenue").alias("revenue")
        )
        .join(
            categories.select("category_id", F.col("title").alias("category_title")),
            "category_id",
            "left",
        )
    )
    tx.replace(
        CATEGORY_REVENUE,
        totals.withColumn("event_month", truncate_to_month("event_date")),
        months,
    )


def stream_category_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Enrich streaming purchases from the catalogue and keep daily revenue per category up to date.

    Purchases of unknown products count under a null category.
    """
    catalogue = {
        name: read_table(spark, data_dir, name) for name in ("products", "categories")
    }
    feed = open_feed(
        spark, data_dir, "activity_log", output_dir, feed_dir, unused=PAYLOAD_COLUMNS
    )
    store = TableStore(spark, feed.folder)
    update_revenue = partial(add_category_revenue, **catalogue)
    feed.run(
        commit_each_batch(
            get_timestamped_purchases(feed.stream),
            store,
            CATEGORY_REVENUE.name,
            update_revenue,
        )
    )
    return (
        store.read(CATEGORY_REVENUE)
        .withColumn("revenue", F.col("revenue").cast("double"))
        .drop("event_month")
    )


def _update_account_counts(
    tx: Transaction, removed: DataFrame, added: DataFrame
) -> None:
    """Decrement the stored counts for ``removed`` accounts and increment them for ``added`` accounts."""

    def to_count_deltas(accounts: DataFrame, sign: int) -> DataFrame:
        return accounts.filter("has_account").select(
            "tier", "country", F.lit(sign).alias("n_accounts")
        )

    counts_and_deltas = (
        tx.read(ACCOUNT_COUNTS)
        .union(to_count_deltas(removed, -1))
        .union(to_count_deltas(added, 1))
    )
    counts = counts_and_deltas.groupBy("tier", "country").agg(
        F.sum("n_accounts").alias("n_accounts")
    )
    tx.replace(ACCOUNT_COUNTS, counts.filter(F.col("n_accounts") > 0))


def apply_changes_and_recount(tx: Transaction, changes: DataFrame) -> None:
    """Upsert changes into the accounts table and adjust the counts for the affected accounts."""
    ACCOUNTS.upsert(
        tx,
        changes_to_states(changes),
        deciding_states,
        partial(_update_account_counts, tx),
    )


def stream_account_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Apply the account change feed continuously, and keep live account counts per tier and country.

    Accounts and counts are updated in the same transaction, so they are always consistent.
    """
    feed = open_feed(spark, data_dir, "account_changes", output_dir, feed_dir)
    store = TableStore(spark, feed.folder)
    if not store.progress.get("started"):
        with store.transaction() as tx:
            empty_accounts = tx.read(ACCOUNTS)
            initialize_accounts(tx, read_table(spark, data_dir, "accounts"))
            _update_account_counts(tx, empty_accounts, tx.read(ACCOUNTS))
    changes = feed.stream.filter(F.col("change_id").isNotNull())
    feed.run(
        commit_each_batch(changes, store, ACCOUNTS.name, apply_changes_and_recount)
    )
    return store.read(ACCOUNT_COUNTS)
