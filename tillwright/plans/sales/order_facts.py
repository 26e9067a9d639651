"""Denormalized order fact table that dashboards read instead of the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import truncate_to_month
from tillwright.operators.profile import find_orphaned_keys
from tillwright.plans.sales.revenue import (
    line_revenue,
    read_nations_with_region,
    order_customer_join_condition,
)
from tillwright.sources.schemas import SCHEMAS
from tillwright.sources.scratch import discard, materialize
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import read_table

FACTS = Table(
    "order_facts",
    """o_orderkey bigint, order_month date, c_mktsegment string, n_name string, r_name string,
    n_lines bigint, n_parts bigint, revenue double, last_ship timestamp_ntz""",
    partition_by="order_month",
)
ORPHANED_LINES = Table("orphaned_lines", SCHEMAS["lineitem"])


def build_order_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one denormalized fact row per order, partitioned by month, and store orphaned line items separately.

    Every order gets a row, even if it has no line items or matching customer. Each run replaces both
    tables in one commit.
    """
    lineitem, orders, customer = (
        read_table(spark, data_dir, name) for name in ("lineitem", "orders", "customer")
    )
    line_totals = lineitem.groupBy("l_orderkey").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("l_partkey").alias("n_parts"),
        F.sum(line_revenue()).alias("revenue"),
        F.max("l_shipdate").alias("last_ship"),
    )
    customers_with_region = customer.join(
        read_nations_with_region(spark, data_dir), "c_nationkey", "left"
    )
    facts = (
        orders.join(customers_with_region, order_customer_join_condition(), "left")
        .join(line_totals, F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .withColumn("order_month", truncate_to_month("o_orderdate"))
        .fillna(0, ["n_lines", "n_parts"])
    )
    # Finding the orphaned keys first avoids shuffling full line item rows, as long as there are few such keys.
    orphaned_keys = materialize(
        find_orphaned_keys(lineitem, "l_orderkey", orders.select("o_orderkey"))
    )
    store = TableStore(spark, output_dir)
    with store.transaction() as tx:
        tx.replace(FACTS, facts)
        tx.replace(
            ORPHANED_LINES, lineitem.join(orphaned_keys, "l_orderkey", "left_semi")
        )
    discard(orphaned_keys)
    store.retire(FACTS)
    store.retire(ORPHANED_LINES)
    return store.read(FACTS)
