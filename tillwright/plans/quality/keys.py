"""Uniqueness and foreign-key checks across the raw tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.profile import find_orphaned_keys, find_duplicate_keys
from tillwright.sources.tables import read_table


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys and orphaned foreign keys, one row per rule and key. Null keys are ignored."""
    load_table = partial(read_table, spark, data_dir)
    activity = load_table("activity_log")
    account_changes = load_table("account_changes")
    products = load_table("products")
    categories = load_table("categories")
    known_users = (
        load_table("accounts")
        .select("user_id")
        .union(account_changes.select("user_id"))
    )
    violations_by_rule = {
        "repeated_event": find_duplicate_keys(activity, "event_id"),
        "repeated_change": find_duplicate_keys(account_changes, "change_id"),
        "repeated_price": find_duplicate_keys(
            load_table("price_changes"), "product_id", "valid_from"
        ),
        "unknown_product": find_orphaned_keys(
            activity, "product_id", products.select("product_id")
        ),
        "unknown_category": find_orphaned_keys(
            products, "category_id", categories.select("category_id")
        ),
        "unknown_parent": find_orphaned_keys(
            categories, "parent_id", categories.select("category_id")
        ),
        "unknown_user": find_orphaned_keys(
            load_table("device_logins"), "user_id", known_users
        ),
    }

    def format_violations(rule: str, violations: DataFrame) -> DataFrame:
        key_time = (
            F.col("valid_from") if "valid_from" in violations.columns else F.lit(None)
        )
        return violations.select(
            F.lit(rule).alias("rule"),
            F.col(violations.columns[0]).alias("key_id"),
            key_time.cast("timestamp_ntz").alias("key_time"),
            "n_rows",
        )

    return reduce(
        DataFrame.union,
        (format_violations(*entry) for entry in violations_by_rule.items()),
    )
