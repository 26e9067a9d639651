"""Funnels, retention and active users.

Events are reduced to one row per user and step, week or day before anything is grouped by the
user alone. Rows with a null user or time are dropped.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.times import (
    WEEK,
    truncate_to_date,
    to_epoch_micros,
    timedelta_to_micros,
    truncate_to_week,
)
from tillwright.operators.joins import lookup_join
from tillwright.operators.series import explode_range
from tillwright.sources.scratch import materialize


def compute_funnel(
    events: DataFrame,
    user: str,
    time: str,
    event_type: str,
    steps: Sequence[str],
    conversion_window: timedelta,
) -> DataFrame:
    """Count the users who complete ``steps`` in order, starting from their earliest event of the first type.

    Each later step is the earliest event of its type strictly after the previous step and at most
    ``conversion_window`` after the first. Returns one row per step: ``step``, the event type, ``n_users``,
    ``conversion`` and ``avg_seconds`` since the first step.
    """
    valid_events = events.dropna(subset=[user, time]).select(
        user, event_type, to_epoch_micros(time).alias("_at")
    )
    event_time = F.col("_at")
    started_at = F.col("_began")
    reached_at = F.col("_reached")
    funnel_entries = (
        valid_events.filter(F.col(event_type) == steps[0])
        .groupBy(user)
        .agg(F.min(event_time).alias("_began"))
    )
    stages = [funnel_entries.withColumn("_reached", started_at)]
    for step in steps[1:]:
        candidates = lookup_join(
            valid_events.filter(F.col(event_type) == step), stages[-1], user
        )
        in_window = candidates.filter(
            (event_time > reached_at)
            & (event_time <= started_at + timedelta_to_micros(conversion_window))
        )
        stages.append(
            in_window.groupBy(user, started_at).agg(F.min(event_time).alias("_reached"))
        )

    elapsed_seconds = ((reached_at - started_at) / 1e6).alias("_seconds")
    completed_steps = reduce(
        DataFrame.union,
        (
            stage.select(F.lit(i).alias("_step"), elapsed_seconds)
            for i, stage in enumerate(stages)
        ),
    )
    seconds_to_step = [
        F.when(F.col("_step") == index, F.col("_seconds"))
        for index in range(len(steps))
    ]
    step_metrics = [
        F.struct(
            F.lit(index + 1).alias("step"),
            F.lit(step).alias(event_type),
            F.count(seconds_to_step[index]).alias("n_users"),
            F.try_divide(
                F.count(seconds_to_step[index]), F.count(seconds_to_step[0])
            ).alias("conversion"),
            F.avg(seconds_to_step[index]).alias("avg_seconds"),
        )
        for index, step in enumerate(steps)
    ]
    return completed_steps.agg(F.array(*step_metrics).alias("_report")).select(
        F.inline("_report")
    )


def compute_weekly_cohorts(events: DataFrame, user: str, time: str) -> DataFrame:
    """Compute weekly retention for each cohort (week of first activity), up to the last week with events.

    Returns ``cohort_week``, ``week_offset``, ``cohort_size``, ``n_active`` and ``retention``.
    """
    user_weeks = (
        events.dropna(subset=[user, time])
        .select(user, truncate_to_week(time).alias("_week"))
        .distinct()
    )
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("_week").over(Window.partitionBy(user))
    )
    active_counts = materialize(
        cohorts.groupBy("cohort_week", "_week").agg(F.count("*").alias("n_active"))
    )

    cohort_sizes = active_counts.filter(F.col("_week") == F.col("cohort_week")).select(
        "cohort_week",
        F.col("n_active").alias("cohort_size"),
        (F.datediff(active_counts.agg(F.max("_week")).scalar(), "cohort_week") / 7)
        .cast("int")
        .alias("_last_offset"),
    )
    grid = explode_range(cohort_sizes, "week_offset", F.lit(0), F.col("_last_offset"))
    n_active = F.zeroifnull("n_active")
    return (
        grid.withColumn("_week", F.date_add("cohort_week", F.col("week_offset") * 7))
        .join(active_counts, ["cohort_week", "_week"], "left")
        .withColumns(
            {"n_active": n_active, "retention": n_active / F.col("cohort_size")}
        )
        .select("cohort_week", "week_offset", "cohort_size", "n_active", "retention")
    )


def compute_weekly_growth_accounting(
    events: DataFrame, user: str, time: str
) -> DataFrame:
    """Count new, retained, reactivated and churned users per week.

    Returns ``week_start``, ``n_new``, ``n_retained`` (also active the previous week), ``n_revived`` (active
    again after a gap) and ``n_lapsed``, for every week from the first to the last with events.
    """
    user_weeks = (
        events.dropna(subset=[user, time])
        .select(user, truncate_to_week(time).alias("week_start"))
        .distinct()
    )
    gap_days = F.datediff(
        "week_start",
        F.lag("week_start").over(Window.partitionBy(user).orderBy("week_start")),
    )
    counts = materialize(
        user_weeks.withColumn("_pause", gap_days)
        .groupBy("week_start")
        .agg(
            F.count("*").alias("_active"),
            F.count_if(F.col("_pause").isNull()).alias("n_new"),
            F.count_if(F.col("_pause") == 7).alias("n_retained"),
            F.count_if(F.col("_pause") > 7).alias("n_revived"),
        )
    )
    all_weeks = F.sequence(F.min("week_start"), F.max("week_start"), F.lit(WEEK))
    calendar = counts.agg(all_weeks.alias("_weeks")).select(
        F.explode("_weeks").alias("week_start")
    )
    previous_counts = counts.select(
        F.date_add("week_start", 7).alias("week_start"),
        F.col("_active").alias("_before"),
    )
    weekly_counts = (
        calendar.join(counts, "week_start", "left")
        .join(previous_counts, "week_start", "left")
        .fillna(0)
    )
    return weekly_counts.withColumn(
        "n_lapsed", F.col("_before") - F.col("n_retained")
    ).drop("_active", "_before")


def count_active_users(
    events: DataFrame, user: str, time: str, spans: Sequence[int]
) -> DataFrame:
    """Count exact distinct users in trailing windows of ``spans`` days, from the first to the last active date.

    Returns ``activity_date``, ``new_users`` and ``users_<n>d`` per span. A user is counted by their most
    recent active day, which is carried forward until their next. Those days are aggregated before
    being exploded over the calendar, so user rows are never duplicated for each day of a window.
    """
    day, max_span = F.col("_day"), max(spans)
    user_days = (
        events.dropna(subset=[user, time])
        .select(user, F.unix_date(truncate_to_date(time)).alias("_day"))
        .distinct()
    )
    user_window = Window.partitionBy(user).orderBy(day)
    activity_periods = user_days.withColumns(
        {
            "_stands_for": F.least(
                F.lead(day).over(user_window) - day, F.lit(max_span)
            ),
            "_is_first": F.lag(day).over(user_window).isNull(),
        }
    )
    counts = materialize(
        activity_periods.groupBy(day, "_stands_for").agg(
            F.count("*").alias("_users"), F.count_if("_is_first").alias("_new")
        )
    )

    days_since_active = F.col("_age")
    exploded = explode_range(
        counts, "_age", F.lit(0), F.col("_stands_for") - 1
    ).withColumn("_day", day + days_since_active)
    date_bounds = counts.agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    calendar = explode_range(
        date_bounds, "_day", F.col("_first"), F.col("_last")
    ).select(day)
    return (
        calendar.join(exploded, "_day", "left")
        .groupBy(F.date_from_unix_date(day).alias("activity_date"))
        .agg(
            F.sum(F.when(days_since_active == 0, F.col("_new")).otherwise(0)).alias(
                "new_users"
            ),
            *(
                F.sum(
                    F.when(days_since_active < n, F.col("_users")).otherwise(0)
                ).alias(f"users_{n}d")
                for n in spans
            ),
        )
    )
