"""Market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators.baskets import top_partners
from tillwright.sources.tables import read_table


def parts_bought_together(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the parts most frequently ordered together with each part, with confidence and lift."""
    top_pairs = top_partners(
        read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_partkey", k
    )
    return top_pairs.withColumnsRenamed(
        {"item": "part_key", "partner": "partner_key", "n_baskets": "n_orders"}
    )
