"""Regression of daily units sold on list price, with one model per category.

Daily sales are sparse, so the full product-by-day grid is never built. Least squares needs only sums,
which are computed from constant-price periods and the days with sales.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.times import DAY, truncate_to_date, timestamp_literal
from tillwright.operators.joins import lookup_join
from tillwright.operators.ranking import latest_per_key
from tillwright.plans.shop import units_sold
from tillwright.sources.scratch import discard, materialize
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import read_table

CATEGORY_MODELS = Table(
    "price_response_slopes",
    "category_id bigint, n_products bigint, n_observations bigint, mean_units double, slope double",
)
PRODUCT_MODELS = Table(
    "price_response_intercepts", "product_id bigint, intercept double, slope double"
)


def fit_price_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 3, 24),
) -> DataFrame:
    """Fit and store a regression of daily units sold on log list price for each category.

    There is one observation per catalogue product and day with a positive start-of-day price. Each category
    has one least-squares ``slope`` and each product has its own intercept. ``elasticity`` is the slope divided
    by mean units. Slope and elasticity are null if no product's price varies.
    """
    table_names = "price_changes", "activity_log", "purchase_quantities", "products"
    price_changes, activity, quantities, products = (
        read_table(spark, data_dir, name) for name in table_names
    )
    price_periods = _build_price_periods(
        price_changes, units_sold(activity, quantities), first_day, last_day
    )
    regression_sums = materialize(
        _compute_regression_sums(price_periods).join(
            products.select("product_id", "category_id"), "product_id"
        )
    )
    category_models = regression_sums.groupBy("category_id").agg(
        F.count("*").alias("n_products"),
        F.sum("n_days").alias("n_observations"),
        (F.sum("units") / F.sum("n_days")).alias("mean_units"),
        F.try_divide(F.sum("covariation"), F.sum("variation")).alias("slope"),
    )
    store = TableStore(spark, output_dir)
    slope = F.col("slope")
    with store.transaction() as tx:
        tx.replace(CATEGORY_MODELS, category_models)
        # Wrap the join key in a struct to make the join null-safe.
        category_key = F.struct("category_id").alias("category")
        product_models = lookup_join(
            regression_sums.select("*", category_key),
            tx.read(CATEGORY_MODELS).select(category_key, slope),
            "category",
        )
        intercept = F.col("units") / F.col("n_days") - F.zeroifnull(slope) * F.col(
            "mean_log_price"
        )
        tx.replace(PRODUCT_MODELS, product_models.withColumn("intercept", intercept))
    discard(regression_sums)
    rounded_cols = {
        "slope": F.round(slope, 6),
        "elasticity": F.round(F.try_divide(slope, "mean_units"), 6),
    }
    return store.read(CATEGORY_MODELS).withColumns(rounded_cols)


def predict_units(store: TableStore, product_prices: DataFrame) -> DataFrame:
    """Add daily ``expected_units`` for each ``product_id`` and ``price``; null if the product has no stored model."""
    with_coefficients = lookup_join(
        product_prices, store.read(PRODUCT_MODELS), "product_id", "left"
    )
    expected_units = F.col("intercept") + F.zeroifnull("slope") * F.log("price")
    return with_coefficients.select(
        *product_prices.columns, expected_units.alias("expected_units")
    )


def _build_price_periods(
    price_changes: DataFrame, sales: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each product's periods of ``n_days`` at one positive start-of-day ``price``, with the ``units`` sold."""
    effective_date = F.date_add(
        truncate_to_date(F.col("valid_from") - F.expr("INTERVAL '0.000001' SECOND")), 1
    )
    effective_changes = price_changes.filter(
        F.col("valid_from") <= timestamp_literal(last_day)
    )
    dated_changes = effective_changes.withColumn(
        "day", F.greatest(effective_date, F.lit(first_day))
    )
    prices = latest_per_key(
        dated_changes, ["product_id", "day"], ["valid_from", "price_id"]
    )
    daily_sales = sales.withColumnRenamed("sold_on", "day").filter(
        F.col("day").between(first_day, last_day)
    )
    # Each product has at most one row per day, so the date range bounds the window partition size.
    product_window = Window.partitionBy("product_id").orderBy("day")
    price = F.last(
        F.when(F.col("price_id").isNotNull(), F.struct("price")), ignorenulls=True
    ).over(product_window)["price"]
    n_days = F.date_diff(
        F.coalesce(F.lead("day").over(product_window), F.lit(last_day + DAY)), "day"
    )
    timeline = prices.join(daily_sales, ["product_id", "day"], "full")
    price_periods = timeline.select(
        "product_id", price.alias("price"), n_days.alias("n_days"), "units"
    )
    return price_periods.filter(F.col("price") > 0).fillna(0, ["units"])


def _compute_regression_sums(price_periods: DataFrame) -> DataFrame:
    """Compute each product's sums of squares and cross-products, centred on its own mean log price."""
    product_window = Window.partitionBy("product_id")
    log_price = F.log("price")
    n_days = F.col("n_days")
    # Subtract the minimum first so that a constant price has a deviation of exactly 0.
    shifted = price_periods.withColumn(
        "above", log_price - F.min(log_price).over(product_window)
    )
    shifted_mean = F.sum(F.col("above") * n_days).over(product_window) / F.sum(
        n_days
    ).over(product_window)
    deviation = F.col("deviation")
    return (
        shifted.withColumn("deviation", F.col("above") - shifted_mean)
        .groupBy("product_id")
        .agg(
            F.sum(n_days).alias("n_days"),
            F.sum("units").alias("units"),
            (F.sum(log_price * n_days) / F.sum(n_days)).alias("mean_log_price"),
            F.sum(deviation * deviation * n_days).alias("variation"),
            F.sum(deviation * F.col("units")).alias("covariation"),
        )
    )
