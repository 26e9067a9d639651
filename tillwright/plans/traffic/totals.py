"""Event aggregates by time period. Event types are matched exactly, and null forms its own group."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.money import to_cents, finite_or_null, sum_cents
from tillwright.functions.times import (
    DAY,
    to_epoch_micros,
    time_bucket_index,
    time_bucket_start,
    truncate_to_week,
)
from tillwright.operators.joins import lookup_join
from tillwright.operators.ordered import split_hot_keys
from tillwright.plans.shop import is_purchase, purchase_cents, revenue
from tillwright.session import size_tasks_for_rows
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import deduplicate_events, read_table

SLIDE = timedelta(hours=6)

# Cube dimensions and the bit each sets in the grouping ID (level) when it is rolled up.
_DIMENSIONS = {"week_start": 4, "event_type": 2, "category_id": 1}
# Every grouping set is a prefix of one of these sort orders.
_SORT_ORDERS = [
    list(_DIMENSIONS),
    ["event_type", "category_id"],
    ["category_id", "week_start"],
]


def hourly_event_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``events`` by hour and event type: row count, distinct users and statistics of finite values."""
    value = finite_or_null(F.col("value"))
    hourly = (
        read_table(spark, data_dir, "events")
        .groupBy(F.window("ts", "1 hour"), "event_type")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum(value).alias("sum_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return hourly.select(*bounds, "*").drop("window")


def sliding_activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity per product over 24-hour windows with a six-hour slide."""
    activity = read_table(spark, data_dir, "activity_log")
    events = deduplicate_events(
        activity.filter(F.col("ts").isNotNull() & F.col("product_id").isNotNull()),
        "product_id",
        "user_id",
        time_bucket_index(to_epoch_micros("ts"), SLIDE).alias("slide"),
        is_purchase().alias("is_purchase"),
        purchase_cents(),
    )
    windows = F.array(*(F.col("slide") - offset for offset in range(DAY // SLIDE)))
    buckets = (
        events.withColumn("window_start", F.explode(windows))
        .groupBy("product_id", "window_start")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_if("is_purchase").alias("n_purchases"),
            revenue(),
        )
        .withColumn("window_start", time_bucket_start("window_start", SLIDE))
    )
    with size_tasks_for_rows(spark, DAY // SLIDE * activity.count()):
        return materialize(buckets)


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of event counts, exact distinct users and amounts by week, event type and category.

    ``level`` is the grouping ID, a bitmask of rolled-up dimensions: 4 for week, 2 for type and 1 for category.
    """
    activity, products = (
        read_table(spark, data_dir, name) for name in ("activity_log", "products")
    )
    prepared = activity.withColumns(
        {"week_start": truncate_to_week("ts"), "cents": to_cents("amount")}
    )
    events = deduplicate_events(
        prepared, "week_start", "event_type", "product_id", "user_id", "cents"
    )
    enriched = lookup_join(
        events, products.select("product_id", "category_id"), "product_id", "left"
    )
    with size_tasks_for_rows(spark, 2 ** len(_DIMENSIONS) * activity.count()):
        regular_events, hot_events = split_hot_keys(
            enriched.select(*_DIMENSIONS, "user_id", "cents"), ["user_id"]
        )
        # The two sets of users are disjoint, so their distinct counts are additive.
        partial_cubes = _cube_regular_users(regular_events).unionByName(
            _cube_hot_users(hot_events)
        )
        cube = partial_cubes.groupBy("level", *_DIMENSIONS).agg(
            F.sum("n_events").alias("n_events"),
            F.sum("n_users").alias("n_users"),
            sum_cents("cents").alias("total_amount"),
        )
        return materialize(cube)


def _cube_regular_users(events: DataFrame) -> DataFrame:
    """Cube pre-aggregated cells, flagging each user's first event per group to make distinct counts additive."""
    grand_total_level = sum(_DIMENSIONS.values())
    for sort_order in _SORT_ORDERS:
        user_window = Window.partitionBy("user_id").orderBy(*sort_order)
        level, is_first = grand_total_level, F.lag("user_id").over(user_window).isNull()
        flags = {f"first_{level}": is_first}
        for dimension in sort_order:
            level -= _DIMENSIONS[dimension]
            is_first |= ~F.col(dimension).eqNullSafe(F.lag(dimension).over(user_window))
            flags[f"first_{level}"] = is_first
        events = events.withColumns(flags)

    flag_columns = [f"first_{level}" for level in range(grand_total_level + 1)]
    cells = events.groupBy(*_DIMENSIONS).agg(
        F.count("*").alias("n_events"),
        F.sum("cents").alias("cents"),
        *(
            F.count(F.when(F.col(flag), F.col("user_id"))).alias(flag)
            for flag in flag_columns
        ),
    )
    return cells.cube(*_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("n_events").alias("n_events"),
        F.get(F.array(*map(F.sum, flag_columns)), F.grouping_id().cast("int")).alias(
            "n_users"
        ),
        F.sum("cents").alias("cents"),
    )


def _cube_hot_users(events: DataFrame) -> DataFrame:
    """Pre-aggregate events by cell and user before cubing, since the cube expands each row eightfold."""
    per_user = events.groupBy(*_DIMENSIONS, "user_id").agg(
        F.count("*").alias("n_events"), F.sum("cents").alias("cents")
    )
    return per_user.cube(*_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("n_events").alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum("cents").alias("cents"),
    )
