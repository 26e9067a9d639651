"""Hourly traffic forecast for the next week."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import HOUR, time_bucket_start
from tillwright.operators.series import explode_range
from tillwright.plans.models.report import report_quality
from tillwright.plans.traffic.health import count_events_per_hour
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import read_table

HOURS_PER_WEEK = 168
HALF_LIFE_HOURS = 6 * HOURS_PER_WEEK

FORECAST = Table(
    "hourly_forecast",
    "hour_start timestamp_ntz, actual bigint, week_before bigint, forecast double",
)


def _with_seasonal_features(hours: DataFrame) -> DataFrame:
    hour = F.col("hour")
    return hours.withColumns(
        {
            "of_day": F.pmod(hour, F.lit(24)),
            "weekday": F.pmod(F.floor(hour / 24), F.lit(7)),
        }
    )


def _fit_seasonality(counts: DataFrame, start_hour: int) -> DataFrame:
    """Return one row of weighted mean counts before ``start_hour``: overall, per weekday and per hour of day."""
    first_hour = counts.filter(F.col("hour") < start_hour).agg(
        F.min("hour").alias("first")
    )
    history = explode_range(
        first_hour, "hour", F.col("first"), F.lit(start_hour - 1)
    ).join(counts, "hour", "left")
    weight = F.pow(0.5, (start_hour - F.col("hour")) / HALF_LIFE_HOURS)
    means = (
        _with_seasonal_features(history)
        .groupingSets([["weekday"], ["of_day"], []], "weekday", "of_day")
        .agg(
            F.try_divide(F.sum(weight * F.zeroifnull("n_events")), F.sum(weight)).alias(
                "mean"
            )
        )
    )

    def collect_means_by(key_col: str) -> Column:
        return F.map_from_entries(
            F.collect_list(
                F.when(F.col(key_col).isNotNull(), F.struct(key_col, "mean"))
            )
        )

    overall_mean = F.max(
        F.when(F.col("weekday").isNull() & F.col("of_day").isNull(), F.col("mean"))
    )
    return means.agg(
        overall_mean.alias("level"),
        collect_means_by("weekday").alias("weekly"),
        collect_means_by("of_day").alias("daily"),
    )


def forecast_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week_start: date = date(2024, 3, 18),
) -> DataFrame:
    """Forecast a week of hourly event counts from daily and weekly seasonality, and evaluate against actuals.

    Each forecast is the overall traffic level multiplied by a weekday factor and an hour-of-day factor.
    All three come from exponentially weighted means over the full prior history, with a six-week half-life.
    """
    start_hour = (week_start - date(1970, 1, 1)) // HOUR
    counts = count_events_per_hour(read_table(spark, data_dir, "activity_log"))
    forecast_hours = explode_range(
        _fit_seasonality(counts, start_hour),
        "hour",
        F.lit(start_hour),
        F.lit(start_hour + HOURS_PER_WEEK - 1),
    )

    def seasonal_factor(means_col: str, key_col: str) -> Column:
        return F.coalesce(
            F.try_divide(F.try_element_at(means_col, key_col), "level"), F.lit(1.0)
        )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual")) ** 2)).alias(
            f"{prediction_col}_rmse"
        )

    prior_week_counts = counts.select(
        (F.col("hour") + HOURS_PER_WEEK).alias("hour"),
        F.col("n_events").alias("week_before"),
    )
    joined = (
        _with_seasonal_features(forecast_hours)
        .join(counts, "hour", "left")
        .join(prior_week_counts, "hour", "left")
    )
    forecast = joined.select(
        time_bucket_start("hour", HOUR).alias("hour_start"),
        F.zeroifnull("n_events").alias("actual"),
        F.zeroifnull("week_before").alias("week_before"),
        (
            F.zeroifnull("level")
            * seasonal_factor("weekly", "weekday")
            * seasonal_factor("daily", "of_day")
        ).alias("forecast"),
    )
    store = TableStore(spark, output_dir)
    with store.transaction() as tx:
        tx.replace(FORECAST, forecast)
        report_quality(
            tx,
            tx.read(FORECAST)
            .agg(rmse("forecast"), rmse("week_before"))
            .first()
            .asDict(),
        )
    return store.read(FORECAST)
