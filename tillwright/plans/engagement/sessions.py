"""Session metrics. A session ends after more than 30 minutes of inactivity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.times import HOUR
from tillwright.operators.intervals import compute_peak_concurrency
from tillwright.operators.sessions import session_paths, session_spans, with_session_no
from tillwright.plans.engagement.users import read_user_activity
from tillwright.plans.shop import SESSION_GAP, purchase_cents, revenue
from tillwright.sources.tables import deduplicate_events, read_table


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cross-device sessions with their entry and exit event types, counts and revenue."""
    activity = read_user_activity(spark, data_dir)
    events = deduplicate_events(
        activity, "user_id", "ts", "event_type", "product_id", purchase_cents()
    )
    sort_key = F.struct("ts", "event_id", "event_type")
    return (
        with_session_no(events, "user_id", "ts", SESSION_GAP)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min(sort_key)["event_type"].alias("entry_type"),
            F.max(sort_key)["event_type"].alias("exit_type"),
            F.count("*").alias("n_events"),
            F.count_distinct("product_id").alias("n_products"),
            revenue(),
        )
    )


def top_session_paths(
    spark: SparkSession, data_dir: str, n_paths: int = 50
) -> DataFrame:
    """Return the most common four-step paths in user sessions; consecutive events of one type count as one step."""
    activity = read_user_activity(spark, data_dir).filter(
        F.col("event_type").isNotNull()
    )
    events = deduplicate_events(activity, "user_id", "ts", "event_type")
    step_cols = ["step_1", "step_2", "step_3", "step_4"]
    paths = session_paths(
        events, "user_id", "ts", "event_id", "event_type", SESSION_GAP, len(step_cols)
    )
    counts = paths.groupBy(*step_cols).agg(
        F.count("*").alias("n_times"),
        F.count_distinct("user_id", "session_no").alias("n_sessions"),
    )
    sort_cols = [F.desc("n_times"), *step_cols]
    top_paths = counts.orderBy(*sort_cols).limit(n_paths)
    return top_paths.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("rank"), "*"
    )


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent device sessions per hour, for capacity planning.

    A session holds its resources until it times out, 30 minutes after its last event.
    """
    sessions = session_spans(
        read_table(spark, data_dir, "activity_log"), "device_id", "ts", SESSION_GAP
    )
    intervals = sessions.withColumn("closes_at", F.col("last_ts") + F.lit(SESSION_GAP))
    peaks = compute_peak_concurrency(intervals, "first_ts", "closes_at", HOUR)
    return peaks.withColumnsRenamed(
        {"bucket_start": "hour_start", "peak": "peak_sessions"}
    )
