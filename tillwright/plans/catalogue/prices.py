"""List price and promotion history. Price changes for the same product and time resolve to the highest ``price_id``."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.changes import build_validity_periods
from tillwright.operators.intervals import compute_max_active_level, aggregate_by_period
from tillwright.operators.joins import asof_join
from tillwright.operators.series import resample_daily
from tillwright.plans.shop import get_purchases
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import deduplicate_events, read_table


def with_price_as_of(
    df: DataFrame,
    time_col: str,
    price_changes: DataFrame,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Add the ``price_id``, ``valid_from`` and ``price`` in effect for each row's product as of ``time_col``.

    A change to a null price takes the product off sale; there is no fallback to an older price.
    """
    matched = asof_join(
        df,
        price_changes,
        ["product_id"],
        time_col,
        "valid_from",
        prefer=F.col("price_id"),
        tolerance=max_age,
    )
    return matched.select(*df.columns, "match.*")


def price_at_event(
    spark: SparkSession, data_dir: str, max_age_days: int = 90
) -> DataFrame:
    """Return every product event with its list price at event time, ignoring prices older than ``max_age_days``."""
    activity, price_changes = (
        read_table(spark, data_dir, name) for name in ("activity_log", "price_changes")
    )
    events = deduplicate_events(
        activity.filter(F.col("product_id").isNotNull()), "product_id", "ts"
    )
    return with_price_as_of(events, "ts", price_changes, timedelta(days=max_age_days))


def daily_price_series(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 3, 24),
) -> DataFrame:
    """Compute the closing price, time-weighted mean price and number of changes per product and day."""
    changes = read_table(spark, data_dir, "price_changes")
    series = resample_daily(
        changes, "product_id", "valid_from", "price", "price_id", first_day, last_day
    )
    return series.withColumnsRenamed(
        {"day": "price_date", "close": "close_price", "mean": "avg_price"}
    )


def promotion_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, buyers and revenue per promotion. Promotions may overlap or be open-ended.

    A purchase counts in full for every promotion it falls in; ``n_shared`` is the number of purchases
    that fall in more than one.
    """
    activity, promotions = (
        read_table(spark, data_dir, name) for name in ("activity_log", "promotions")
    )
    totals = aggregate_by_period(
        get_purchases(activity, "product_id", "ts", "user_id"),
        promotions,
        key="product_id",
        time="ts",
        member="user_id",
        sums=["cents"],
        period_id="promo_id",
        start="starts_at",
        end="ends_at",
    )
    return promotions.join(totals, "promo_id", "left").select(
        "promo_id",
        "product_id",
        F.zeroifnull("n_points").alias("n_purchases"),
        F.zeroifnull("n_members").alias("n_buyers"),
        F.zeroifnull("n_shared").alias("n_shared"),
        (F.zeroifnull("cents") / 100).alias("revenue"),
    )


def promotion_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each product's overlapping promotions into periods with the highest active discount.

    Adjacent periods with the same ``percent_off`` are merged; ``valid_to`` is exclusive and null if
    open-ended. Promotions with an empty interval or a ``percent_off`` outside 1 to 100 are ignored.
    """
    promotions = read_table(spark, data_dir, "promotions").filter(
        F.col("percent_off").between(1, 100)
    )
    max_discounts = compute_max_active_level(
        promotions, "product_id", "starts_at", "ends_at", "percent_off", max_level=100
    )
    states = materialize(max_discounts).withColumn(
        "on_offer", F.col("percent_off").isNotNull()
    )
    return build_validity_periods(
        states, "product_id", "since", "on_offer", ["percent_off"]
    ).drop("version")
