"""Business definitions and metrics shared by the shop's jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.money import to_cents, sum_cents_or_zero
from tillwright.functions.times import truncate_to_date
from tillwright.sources.tables import deduplicate_events

SESSION_GAP = timedelta(minutes=30)

# Product event types, in purchase funnel order.
SHOPPING_STEPS = ("view", "click", "cart", "purchase")


def is_purchase() -> Column:
    """Match the purchase event type exactly; 'PURCHASE' and 'purchase ' do not match."""
    return F.col("event_type") == "purchase"


def purchase_cents() -> Column:
    """Return the purchase or refund amount as ``cents``; null for other events, even carts with an amount."""
    return F.when(is_purchase(), to_cents("amount")).alias("cents")


def get_purchases(activity: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated purchases with ``event_id``, the amount as ``cents`` and the given columns."""
    return deduplicate_events(
        activity.filter(is_purchase()), purchase_cents(), *columns
    )


def units_sold(activity: DataFrame, quantities: DataFrame) -> DataFrame:
    """Sum ``units`` sold per ``product_id`` and ``sold_on`` date, excluding refunds.

    A purchase counts as one unit unless the checkout recorded a higher quantity.
    """
    sales = get_purchases(
        activity.filter(F.zeroifnull("amount") >= 0),
        "product_id",
        truncate_to_date("ts").alias("sold_on"),
    )
    enriched = sales.dropna(subset=["product_id", "sold_on"]).join(
        quantities, "event_id", "left"
    )
    return enriched.groupBy("product_id", "sold_on").agg(
        F.sum(F.greatest("quantity", F.lit(1))).alias("units")
    )


def revenue() -> Column:
    """Return an aggregate expression that sums purchase ``cents`` into ``revenue``."""
    return sum_cents_or_zero("cents").alias("revenue")


def purchase_totals() -> list[Column]:
    """Return the ``n_purchases``, ``n_buyers`` and ``revenue`` aggregates. Input rows must be purchases."""
    return [
        F.count("*").alias("n_purchases"),
        F.count_distinct("user_id").alias("n_buyers"),
        revenue(),
    ]
