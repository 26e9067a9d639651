"""Product recommendations based on user transitions between categories.

The model learns which categories are adjacent in user histories, and how popular each product is within its
category. A product's score is the user's affinity for its category times its popularity share in that category.
The top-k results are exact, without scoring any user against the whole catalogue.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.times import to_epoch_micros, timestamp_literal
from tillwright.operators.joins import lookup_join
from tillwright.operators.ordered import with_lags
from tillwright.operators.ranking import top_k_per_group, with_global_rank
from tillwright.operators.series import explode_range
from tillwright.operators.shelves import find_candidate_rank_ranges
from tillwright.plans.engagement.users import read_user_activity
from tillwright.plans.models.report import report_quality
from tillwright.plans.shop import SHOPPING_STEPS
from tillwright.session import size_tasks_for_rows
from tillwright.sources.scratch import materialize, temporary_steps
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import read_table

RECOMMENDATIONS = Table(
    "recommendations", "user_id bigint, rank int, product_id bigint, score double"
)

# Target number of (user, category) pairs in each block of users to score.
PREFERENCES_PER_BLOCK = 100_000
# Each block receives a category's top SHARES_PER_RANK * k popularity shares. Affects performance only.
SHARES_PER_RANK = 4

_USER_PRODUCT_KEY = ["user_id", "product_id"]


@temporary_steps()
def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 3, 11),
    k: int = 10,
) -> DataFrame:
    """Recommend unseen products to each user, training on browsing and purchase events before ``cutoff``.

    The stored quality report counts the users who interacted with a recommended product from ``cutoff`` on,
    for both the model and a popularity baseline.
    """
    activity = read_user_activity(spark, data_dir)
    store = TableStore(spark, output_dir)
    with size_tasks_for_rows(spark, 2 * activity.count()):
        _build_recommendations(
            materialize(
                _aggregate_interactions(
                    activity, read_table(spark, data_dir, "products")
                )
            ),
            store,
            cutoff,
            k,
        )
    return store.read(RECOMMENDATIONS)


def _build_recommendations(
    interactions: DataFrame, store: TableStore, cutoff: date, k: int
) -> None:
    training = interactions.filter(F.col("first_ts") < timestamp_literal(cutoff))
    popularity = training.groupBy("product_id", "category").agg(
        F.count("*").alias("n_users")
    )
    popularity = with_global_rank(
        popularity, [F.desc("n_users"), "product_id"]
    ).withColumnRenamed("rank", "place")
    popular_unseen = materialize(_get_popular_unseen(training, popularity, k))

    # Fallback scores are negative, so they only fill the slots that the model leaves empty.
    fallback = popular_unseen.select(
        *_USER_PRODUCT_KEY, (-1 / F.col("n_users")).alias("score")
    )
    candidates = _score_unseen_candidates(
        training, materialize(_compute_category_transitions(training)), popularity, k
    ).unionByName(fallback)
    scores = candidates.groupBy(*_USER_PRODUCT_KEY).agg(
        F.round(F.max("score"), 12).alias("score")
    )

    with store.transaction() as tx:
        tx.replace(
            RECOMMENDATIONS,
            top_k_per_group(scores, ["user_id"], [F.desc("score"), "product_id"], k),
        )
        holdout = interactions.filter(F.col("last_ts") >= timestamp_literal(cutoff))
        hits = {
            "model_hits": _count_users_with_hits(tx.read(RECOMMENDATIONS), holdout),
            "popularity_hits": _count_users_with_hits(popular_unseen, holdout),
        }
        report_quality(tx, hits)


def _aggregate_interactions(activity: DataFrame, products: DataFrame) -> DataFrame:
    """Return first and last interaction times per user and catalogue product. Null categories form one category."""
    interactions = (
        activity.filter(F.col("event_type").isin(*SHOPPING_STEPS))
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    return lookup_join(
        interactions,
        products.select("product_id", F.xxhash64("category_id").alias("category")),
        "product_id",
    )


def _compute_category_transitions(interactions: DataFrame) -> DataFrame:
    """Return transition ``targets`` and probabilities (``chances``) per ``category``, counting both directions."""
    transitions = with_lags(
        interactions,
        ["user_id"],
        to_epoch_micros("first_ts"),
        F.col("category"),
        ["origin"],
        ["product_id"],
    )
    both_directions = F.expr(
        "stack(2, origin, category, category, origin) AS (origin, category)"
    )
    transitions = transitions.dropna().select("user_id", both_directions)
    # Count distinct users rather than transitions so that one very active account cannot dominate the model.
    user_counts = transitions.groupBy("origin", "category").agg(
        F.count_distinct("user_id").alias("n_movers")
    )
    probabilities = user_counts.withColumn(
        "chance",
        F.col("n_movers") / F.sum("n_movers").over(Window.partitionBy("origin")),
    )
    outgoing = probabilities.groupBy("origin").agg(
        F.collect_list(F.struct("category", "chance")).alias("onward")
    )
    return outgoing.select("origin", "onward.category", "onward.chance").toDF(
        "category", "targets", "chances"
    )


def _score_unseen_candidates(
    interactions: DataFrame, transitions: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Score every unseen product that could rank in a user's top ``k``.

    In a large shop the category transition matrix is nearly dense. To avoid emitting a row per user and category,
    each block of users receives the transitions and category rankings it needs and emits only candidate rank ranges.
    """
    ranked_products = with_global_rank(
        popularity, ["category", F.desc("n_users"), "product_id"]
    )
    category_stats = ranked_products.groupBy("category").agg(
        F.min("rank").alias("first"),
        F.max("rank").alias("last"),
        F.sum("n_users").alias("demand"),
    )
    shares = lookup_join(ranked_products, category_stats, "category").withColumn(
        "share", F.col("n_users") / F.col("demand")
    )
    shares = materialize(
        shares.select("category", "first", "last", "rank", "product_id", "share")
    )
    top_by_category = shares.filter(
        F.col("rank") < F.col("first") + SHARES_PER_RANK * k
    ).groupBy("category", "first", "last")
    top_shares = top_by_category.agg(
        F.sort_array(F.collect_list("share"), asc=False).alias("shares")
    )

    # Each user has at most one row per category, regardless of activity volume.
    preferences = materialize(interactions.groupBy("user_id", "category").count())
    n_blocks = max(
        math.ceil(preferences.count() / PREFERENCES_PER_BLOCK),
        interactions.sparkSession.sparkContext.defaultParallelism,
    )
    preferences = preferences.withColumn(
        "block", F.pmod(F.xxhash64("user_id"), F.lit(n_blocks))
    )
    block_transitions = lookup_join(
        preferences.select("block", "category").distinct(), transitions, "category"
    )
    target_shares = lookup_join(
        block_transitions.select(
            "block", F.explode("targets").alias("category")
        ).distinct(),
        top_shares,
        "category",
    )
    model = block_transitions.unionByName(target_shares, allowMissingColumns=True)
    blocks = preferences.groupBy("block").cogroup(
        model.toDF(*model.columns).groupBy("block")
    )
    candidate_ranges = blocks.applyInArrow(
        lambda preferences, model: find_candidate_rank_ranges(preferences, model, k),
        "user_id bigint, pull double, first bigint, last bigint",
    )

    candidate_ranks = explode_range(
        candidate_ranges, "rank", F.col("first"), F.col("last")
    ).select("user_id", "pull", "rank")
    scored = lookup_join(candidate_ranks, shares, "rank").select(
        *_USER_PRODUCT_KEY, (F.col("pull") * F.col("share")).alias("score")
    )
    return scored.join(interactions, _USER_PRODUCT_KEY, "left_anti")


def _get_popular_unseen(
    interactions: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return each user's ``k`` most popular unseen products. With n products seen, only the top n + k can qualify."""
    seen_counts = interactions.groupBy("user_id").agg(F.count("*").alias("n_met"))
    candidate_ranks = explode_range(
        seen_counts, "place", F.lit(1), F.col("n_met") + k, spread=True
    )
    unseen = lookup_join(candidate_ranks, popularity, "place").join(
        interactions, _USER_PRODUCT_KEY, "left_anti"
    )
    return top_k_per_group(unseen, ["user_id"], ["place"], k).select(
        *_USER_PRODUCT_KEY, "n_users"
    )


def _count_users_with_hits(recommendations: DataFrame, holdout: DataFrame) -> int:
    return (
        recommendations.join(holdout, _USER_PRODUCT_KEY, "left_semi")
        .select("user_id")
        .distinct()
        .count()
    )
