"""Warehouse stock snapshots. Each row is a pallet, so identical rows are separate pallets rather than duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import truncate_to_date
from tillwright.operators.changes import diff_consecutive_snapshots
from tillwright.plans.catalogue.prices import with_price_as_of
from tillwright.plans.shop import units_sold
from tillwright.sources.tables import read_table


def stock_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pallets added and removed between consecutive stock snapshots."""
    return diff_consecutive_snapshots(
        read_table(spark, data_dir, "stock_snapshots"), "snapshot_date"
    )


def stock_value_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock units, weight and value per warehouse, using prices as of the start of each snapshot date."""
    pallets, price_changes, products = (
        read_table(spark, data_dir, name)
        for name in ("stock_snapshots", "price_changes", "products")
    )
    stock = (
        pallets.groupBy("snapshot_date", "warehouse", "product_id")
        .agg(
            F.count("*").alias("n_pallets"),
            F.zeroifnull(F.sum("on_hand")).alias("units"),
        )
        .withColumn("valued_at", F.col("snapshot_date").cast("timestamp_ntz"))
    )
    weights = products.select(
        "product_id", F.col("parcel.weight_g").cast("decimal(10,0)").alias("weight_g")
    )
    units = F.col("units")
    return (
        with_price_as_of(stock, "valued_at", price_changes)
        .join(weights, "product_id", "left")
        .groupBy("snapshot_date", "warehouse")
        .agg(
            F.sum("n_pallets").alias("n_pallets"),
            F.sum(
                F.when(F.col("price").isNull(), F.col("n_pallets")).otherwise(0)
            ).alias("n_unpriced"),
            F.sum(units).alias("units"),
            F.zeroifnull(F.sum(units * F.col("price")))
            .cast("double")
            .alias("stock_value"),
            (
                F.zeroifnull(F.sum(units * F.col("weight_g"))).cast("double") / 1000
            ).alias("weight_kg"),
        )
    )


def stock_cover_days(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Compute days of stock cover per product, based on its sales rate in the ``days`` days before each snapshot.

    A product is included if it has a pallet or sold in that window, so stock-outs appear with 0 ``units``.
    ``n_sold`` counts units excluding refunds, and the rate is averaged over the days that the log covers.
    ``cover_days`` is null if nothing sold, and 0 if total stock across warehouses is zero or negative.
    """
    pallets, activity, quantities = (
        read_table(spark, data_dir, name)
        for name in ("stock_snapshots", "activity_log", "purchase_quantities")
    )
    stock = pallets.groupBy("snapshot_date", "product_id").agg(
        F.sum("on_hand").alias("units")
    )
    first_day, last_day = activity.agg(
        F.min(truncate_to_date("received_at")), F.max(truncate_to_date("received_at"))
    ).first()
    lookback_dates = F.sequence(
        F.date_sub("snapshot_date", days), F.date_sub("snapshot_date", 1)
    )
    logged_dates = F.filter(
        lookback_dates, lambda day: day.between(first_day, last_day)
    )
    snapshot_dates = pallets.select("snapshot_date").distinct()
    sales = (
        units_sold(activity, quantities)
        .join(
            snapshot_dates.select(
                "*",
                F.size(logged_dates).alias("n_days"),
                F.explode(logged_dates).alias("sold_on"),
            ),
            "sold_on",
        )
        .groupBy("snapshot_date", "product_id")
        .agg(F.sum("units").alias("n_sold"), F.max("n_days").alias("n_days"))
    )
    cover_days = F.greatest("units", F.lit(0)) / F.col("n_sold") * F.col("n_days")
    stock_cover = stock.join(sales, ["snapshot_date", "product_id"], "full").withColumn(
        "cover_days", cover_days
    )
    return stock_cover.fillna(0, ["units", "n_sold"]).drop("n_days")
