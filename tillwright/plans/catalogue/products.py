"""Product demand by category, tag and browsing behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.money import sum_cents_or_zero
from tillwright.functions.times import to_epoch_micros
from tillwright.operators.graphs import find_ancestor_paths, page_rank
from tillwright.operators.ordered import with_lags
from tillwright.plans.shop import (
    SESSION_GAP,
    SHOPPING_STEPS,
    purchase_cents,
    get_purchases,
    revenue,
)
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import deduplicate_events, read_table


def category_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product counts and revenue over a category tree of any depth.

    Each category counts once per subtree, even in a cycle. ``root_id`` and ``depth`` are null where
    the parent links form a cycle or reference a missing category.
    """
    activity, products, categories = (
        read_table(spark, data_dir, name)
        for name in ("activity_log", "products", "categories")
    )
    per_product = (
        get_purchases(activity, "product_id")
        .groupBy("product_id")
        .agg(F.sum("cents").alias("cents"))
    )
    per_category = (
        products.join(per_product, "product_id", "left")
        .groupBy("category_id")
        .agg(F.count("*").alias("n_products"), F.sum("cents").alias("cents"))
    )
    tree = find_ancestor_paths(categories, "category_id", "parent_id").join(
        per_category, "category_id", "left"
    )
    depth = F.when(F.col("root").isNotNull(), F.size("path") - 1).alias("depth")
    exploded_paths = tree.select(
        "root",
        depth,
        "n_products",
        "cents",
        F.posexplode("path").alias("steps", "category_id"),
    )
    is_self = F.col("steps") == 0
    return exploded_paths.groupBy("category_id").agg(
        F.max(F.when(is_self, F.col("root"))).alias("root_id"),
        F.max(F.when(is_self, F.col("depth"))).alias("depth"),
        F.count("*").alias("n_categories"),
        F.zeroifnull(F.sum("n_products")).alias("n_products"),
        sum_cents_or_zero(F.when(is_self, F.col("cents"))).alias("own_revenue"),
        sum_cents_or_zero("cents").alias("tree_revenue"),
    )


def tag_event_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot events into view, click, cart and purchase counts plus revenue per product tag.

    Tags are trimmed and lower-cased, and an event counts in full for each tag of its product.
    """
    activity, products = (
        read_table(spark, data_dir, name) for name in ("activity_log", "products")
    )
    shopping_events = activity.filter(F.col("event_type").isin(*SHOPPING_STEPS))
    per_product = (
        deduplicate_events(
            shopping_events, "product_id", "event_type", purchase_cents()
        )
        .groupBy("product_id")
        .agg(
            *(
                F.count_if(F.col("event_type") == step).alias(step)
                for step in SHOPPING_STEPS
            ),
            F.sum("cents").alias("cents"),
        )
    )
    tags = F.array_distinct(F.transform("tags", lambda tag: F.lower(F.trim(tag))))
    return (
        products.join(per_product, "product_id", "left")
        .withColumn("tag", F.explode(tags))
        .filter(F.col("tag") != "")
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_products"),
            *(F.zeroifnull(F.sum(step)).alias(f"n_{step}s") for step in SHOPPING_STEPS),
            revenue(),
        )
    )


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in the graph of product-to-product transitions.

    A transition is two consecutive views of different products on one device, at most 30 minutes apart.
    ``score`` is the product's PageRank over all transitions, accurate to within 0.1%.
    """
    activity = read_table(spark, data_dir, "activity_log")
    views = deduplicate_events(
        activity.filter(F.col("event_type") == "view"), "device_id", "product_id", "ts"
    ).dropna()
    lagged_views = with_lags(
        views,
        ["device_id"],
        to_epoch_micros("ts"),
        F.struct("product_id", "ts"),
        tiebreak=["event_id"],
    )
    source = F.col("previous.product_id")
    target = F.col("product_id")
    transitions = materialize(
        lagged_views.filter(
            (source != target)
            & (F.col("ts") - F.col("previous.ts") <= F.lit(SESSION_GAP))
        )
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(F.count("*").alias("n_moves"))
    )
    degrees = (
        transitions.selectExpr(
            "stack(2, target, n_moves, 0L, source, 0L, n_moves) AS (product_id, n_in, n_out)"
        )
        .groupBy("product_id")
        .agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out"))
    )
    return degrees.join(
        page_rank(transitions).withColumnRenamed("node", "product_id"), "product_id"
    )
