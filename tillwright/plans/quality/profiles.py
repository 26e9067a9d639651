"""Data profiling of the raw event log. Column profiles count rows as stored, including duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions import strict_json
from tillwright.functions.times import truncate_to_week
from tillwright.operators.profile import (
    approximate_profile,
    exact_profile,
    find_frequent_keys,
)
from tillwright.sources.tables import deduplicate_events, read_table


def profile_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts, distinct counts, ranges and quantiles for every column of the event log."""
    return exact_profile(
        read_table(spark, data_dir, "activity_log"), percents=(25, 50, 75, 99)
    )


def profile_activity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the event log in a single scan, with approximate distinct counts and quantiles."""
    return approximate_profile(
        read_table(spark, data_dir, "activity_log"), percents=(25, 50, 75)
    )


def hot_keys_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys: the users, devices and products that account for a large share of the event log."""
    activity = read_table(spark, data_dir, "activity_log")
    return find_frequent_keys(activity, ["user_id", "device_id", "product_id"], share)


def props_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types in each week's JSON payloads to detect schema drift.

    A payload that is not a single strictly valid JSON object counts once, with a null key and the type 'invalid'.
    """
    activity = read_table(spark, data_dir, "activity_log")
    events = deduplicate_events(
        activity.filter(F.col("props").isNotNull()), "received_at", "props"
    )
    # Many payloads are identical, so parse each distinct payload only once per week.
    payloads = events.groupBy(
        truncate_to_week("received_at").alias("week_start"), "props"
    ).agg(F.count("*").alias("n_events"), F.min("received_at").alias("first_seen"))
    invalid_marker = F.array(
        F.struct(
            F.lit(None).cast("string").alias("name"), F.lit("invalid").alias("type")
        )
    )
    member_types = F.coalesce(
        strict_json.get_member_types(F.col("members")), invalid_marker
    )
    return (
        payloads.withColumn("members", strict_json.parse_members(F.col("props")))
        .select(
            "week_start",
            F.inline_outer(member_types).alias("prop_key", "json_type"),
            "n_events",
            "first_seen",
        )
        .filter(F.col("json_type").isNotNull())
        .groupBy("week_start", "prop_key", "json_type")
        .agg(
            F.sum("n_events").alias("n_events"), F.min("first_seen").alias("first_seen")
        )
    )
