"""Per-user and aggregate activity metrics. Events with a null user id or timestamp are excluded."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import (
    DAY,
    truncate_to_date,
    truncate_to_month,
    truncate_to_week,
)
from tillwright.operators.cohorts import (
    count_active_users,
    compute_funnel,
    compute_weekly_cohorts,
    compute_weekly_growth_accounting,
)
from tillwright.operators.ordered import RollingAggregate, with_rolling_aggregates
from tillwright.operators.profile import HLL_BITS
from tillwright.plans.shop import SHOPPING_STEPS, purchase_cents
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import deduplicate_events, read_table

DAILY_SKETCHES = Table("daily_user_sketches", "activity_date date, users binary")


def read_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log rows with a non-null user id and timestamp."""
    activity = read_table(spark, data_dir, "activity_log")
    return activity.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def rolling_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every event, compute its user's event count, spend and maximum load time over the trailing 24 hours."""
    events = deduplicate_events(
        read_user_activity(spark, data_dir),
        "user_id",
        "ts",
        purchase_cents(),
        "load_ms",
    )
    measures = {
        "n_events_24h": RollingAggregate(F.sum, F.lit(1)),
        "spend_24h": RollingAggregate(F.sum, F.zeroifnull("cents")),
        "max_load_ms_24h": RollingAggregate(F.max, F.col("load_ms")),
    }
    return with_rolling_aggregates(events, ["user_id"], "ts", DAY, measures).select(
        "event_id",
        "user_id",
        "ts",
        "n_events_24h",
        (F.col("spend_24h") / 100).alias("spend_24h"),
        "max_load_ms_24h",
    )


def purchase_funnel(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Count the users who convert from view to click, cart and purchase within ``days`` days of their first view."""
    activity = read_user_activity(spark, data_dir)
    return compute_funnel(
        activity, "user_id", "ts", "event_type", SHOPPING_STEPS, timedelta(days=days)
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly user cohort that is active in each later week."""
    return compute_weekly_cohorts(read_user_activity(spark, data_dir), "user_id", "ts")


def weekly_user_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, revived and lapsed users per week, accounting for every change in weekly active users."""
    return compute_weekly_growth_accounting(
        read_user_activity(spark, data_dir), "user_id", "ts"
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of new, daily, 7-day and 28-day active users for every calendar day."""
    return count_active_users(
        read_user_activity(spark, data_dir), "user_id", "ts", spans=(1, 7, 28)
    )


def active_users_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store one HyperLogLog sketch per day and estimate distinct users per day, week, month and overall."""
    by_day = read_user_activity(spark, data_dir).groupBy(
        truncate_to_date("ts").alias("activity_date")
    )
    store = TableStore(spark, output_dir)
    with store.transaction() as tx:
        tx.replace(
            DAILY_SKETCHES,
            by_day.agg(F.hll_sketch_agg("user_id", HLL_BITS).alias("users")),
        )
    return combine_daily_sketches(store.read(DAILY_SKETCHES))


def combine_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily HyperLogLog sketches to estimate distinct users at every grain, without reading the event log."""
    day = F.col("activity_date")
    period_starts = {
        "day": day,
        "week": truncate_to_week(day),
        "month": truncate_to_month(day),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "users")
        .groupBy("grain", "period_start")
        .agg(
            F.count("*").alias("n_days"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )
