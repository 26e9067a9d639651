"""Device-to-user identity resolution. Failed logins have no user id and are ignored."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.graphs import connected_components
from tillwright.operators.joins import asof_join, lookup_join
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import deduplicate_events, read_table


def _read_user_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_logins").filter(
        F.col("user_id").isNotNull()
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users who are linked, directly or transitively, by logins on shared devices.

    ``cluster_id`` is the cluster's lowest user id.
    """
    device_users = (
        _read_user_logins(spark, data_dir).select("device_id", "user_id").distinct()
    )
    # Linking each user to the device's lowest user id needs one edge per user instead of one per pair.
    anchors = device_users.groupBy("device_id").agg(F.min("user_id").alias("anchor"))
    edges = materialize(
        lookup_join(device_users, anchors, "device_id")
        .groupBy("user_id", "anchor")
        .agg(F.count_if(F.col("user_id") == F.col("anchor")).alias("n_anchored"))
    )
    components = connected_components(
        edges.select("user_id", "anchor")
    ).withColumnRenamed("node", "user_id")
    users = (
        edges.groupBy("user_id")
        .agg(F.sum("n_anchored").alias("n_anchored"))
        .join(components, "user_id", "left")
        .withColumn("cluster_id", F.coalesce("component", "user_id"))
    )
    cluster_sizes = users.groupBy("cluster_id").agg(
        F.count("*").alias("n_users"), F.sum("n_anchored").alias("n_devices")
    )
    return lookup_join(users, cluster_sizes, "cluster_id").select(
        "user_id", "cluster_id", "n_users", "n_devices"
    )


def attribute_anonymous_events(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Attribute each anonymous event to the user with the nearest login on the same device, within ``days`` days.

    Ties are broken by the earlier login, then by the lowest user id.
    """
    activity = read_table(spark, data_dir, "activity_log")
    matched = asof_join(
        deduplicate_events(
            activity.filter(F.col("user_id").isNull()), "device_id", "ts"
        ),
        _read_user_logins(spark, data_dir).distinct(),
        ["device_id"],
        "ts",
        "login_at",
        prefer=F.bitwise_not("user_id"),
        tolerance=timedelta(days=days),
        direction="nearest",
    )
    return matched.select(
        "event_id",
        "device_id",
        F.col("match.user_id").alias("matched_user_id"),
        "match.login_at",
    )
