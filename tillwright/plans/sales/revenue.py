"""Revenue reports. Monetary sums are exact and ignore null, non-finite and out-of-range prices."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.money import apply_discount, price
from tillwright.functions.times import timestamp_literal
from tillwright.operators.ranking import top_k_per_group
from tillwright.operators.series import explode_range
from tillwright.sources.tables import read_table


def read_nations_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``c_nationkey``, ``n_name``, ``r_regionkey`` and ``r_name``; region columns are null if unmatched."""
    nation, region = (
        read_table(spark, data_dir, name) for name in ("nation", "region")
    )
    joined = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left")
    return joined.select(
        F.col("n_nationkey").alias("c_nationkey"), "n_name", "r_regionkey", "r_name"
    )


def line_revenue() -> Column:
    """Return the exact discounted price of a ``lineitem`` row."""
    return apply_discount(F.col("l_extendedprice"), F.col("l_discount"))


def order_customer_join_condition() -> Column:
    """Return the join condition between ``orders`` and ``customer``."""
    return F.col("o_custkey") == F.col("c_custkey")


def _read_priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders")
    return orders.select(
        "o_custkey", "o_orderdate", price(F.col("o_totalprice")).alias("price")
    ).dropna()


def revenue_by_region(
    spark: SparkSession, data_dir: str, year: int = 1997
) -> DataFrame:
    """Compute the line item count and discounted revenue per customer region for one year's orders."""
    lineitem, orders, customer = (
        read_table(spark, data_dir, name) for name in ("lineitem", "orders", "customer")
    )
    nations = read_nations_with_region(spark, data_dir).filter(
        F.col("r_regionkey").isNotNull()
    )
    order_date = F.col("o_orderdate")
    orders_in_year = orders.filter(
        (order_date >= timestamp_literal(date(year, 1, 1)))
        & (order_date < timestamp_literal(date(year + 1, 1, 1)))
    )
    # Line items can be heavily skewed by nation, so aggregate them before joining the nation dimension.
    nation_totals = (
        lineitem.join(orders_in_year, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customer, order_customer_join_condition())
        .groupBy("c_nationkey")
        .agg(F.count("*").alias("n_lines"), F.sum(line_revenue()).alias("revenue"))
    )
    return (
        nation_totals.join(nations, "c_nationkey")
        .groupBy("r_name")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, customers and order value by region, nation and year, with subtotals and a grand total.

    ``level`` is the grouping id: 0 for detail rows, 1 for nation subtotals, 3 for region subtotals and 7 for
    the grand total. It distinguishes a rolled-up null from a missing name or date.
    """
    orders, customer = (
        read_table(spark, data_dir, name) for name in ("orders", "customer")
    )
    # Rollup replicates each row once per level, so pre-aggregate orders by customer and year.
    yearly_totals = orders.groupBy(
        "o_custkey", F.year("o_orderdate").alias("order_year")
    ).agg(
        F.count("*").alias("n_orders"),
        F.sum(price(F.col("o_totalprice"))).alias("total_price"),
    )
    return (
        yearly_totals.join(customer, order_customer_join_condition(), "left")
        .join(read_nations_with_region(spark, data_dir), "c_nationkey", "left")
        .rollup("r_name", "n_name", "order_year")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("n_orders").alias("n_orders"),
            F.count_distinct("o_custkey").alias("n_customers"),
            F.sum("total_price").cast("double").alias("total_price"),
        )
        .select(
            "level",
            "r_name",
            "n_name",
            "order_year",
            "n_orders",
            "n_customers",
            "total_price",
        )
    )


def top_customers_per_nation(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top customers by spend per nation and year, breaking ties by lowest customer key."""
    customer_spend = (
        _read_priced_orders(spark, data_dir)
        .groupBy("o_custkey", F.year("o_orderdate").alias("order_year"))
        .agg(F.count("*").alias("n_orders"), F.sum("price").alias("spend"))
        .join(read_table(spark, data_dir, "customer"), order_customer_join_condition())
        .join(
            read_table(spark, data_dir, "nation"),
            F.col("c_nationkey") == F.col("n_nationkey"),
        )
    )
    ranked = top_k_per_group(
        customer_spend, ["n_name", "order_year"], [F.desc("spend"), "c_custkey"], k
    )
    return ranked.select(
        "n_name",
        "order_year",
        "rank",
        "c_custkey",
        "c_name",
        "n_orders",
        F.col("spend").cast("double"),
    )


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly order value per nation, with trailing three-month, year-to-date and year-on-year metrics.

    Missing months between a nation's first and last order are filled with 0, so that row-based
    windows line up with calendar months.
    """
    month, revenue = F.col("month"), F.col("revenue")
    monthly_totals = (
        _read_priced_orders(spark, data_dir)
        .join(read_table(spark, data_dir, "customer"), order_customer_join_condition())
        .join(
            read_table(spark, data_dir, "nation"),
            F.col("c_nationkey") == F.col("n_nationkey"),
        )
        .groupBy(
            "n_name",
            (F.year("o_orderdate") * 12 + F.month("o_orderdate") - 1).alias(
                "order_month"
            ),
        )
        .agg(F.sum("price").alias("revenue"))
    )
    nation_window = Window.partitionBy("n_name")
    fill_until = F.coalesce(
        F.lead("order_month").over(nation_window.orderBy("order_month")) - 1,
        "order_month",
    )
    gap_filled = explode_range(
        monthly_totals.withColumn("until", fill_until),
        "month",
        F.col("order_month"),
        F.col("until"),
    )
    gap_filled = gap_filled.withColumns(
        {
            "revenue": F.when(month == F.col("order_month"), revenue).otherwise(0),
            "year": F.floor(month / 12),
        }
    )
    month_window = nation_window.orderBy(month)
    ytd_window = Window.partitionBy("n_name", "year").orderBy(month)
    return gap_filled.select(
        "n_name",
        F.make_date("year", month % 12 + 1, F.lit(1)).alias("month_start"),
        revenue.cast("double"),
        F.sum(revenue)
        .over(month_window.rowsBetween(-2, 0))
        .cast("double")
        .alias("revenue_3m"),
        F.sum(revenue).over(ytd_window).cast("double").alias("revenue_ytd"),
        F.try_divide(
            revenue.cast("double"), F.lag(revenue, 12).over(month_window).cast("double")
        ).alias("yoy_ratio"),
    )
