"""Last-touch attribution of purchases to marketing campaigns."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.text import extract_query_parameter
from tillwright.operators.joins import asof_join
from tillwright.plans.engagement.users import read_user_activity
from tillwright.plans.shop import purchase_totals, get_purchases
from tillwright.sources.tables import deduplicate_events, read_table

CAMPAIGN_PARAMETER = "utm_campaign"


def campaign_attribution(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Attribute each purchase to its user's last campaign touch within ``days`` days, and aggregate per campaign.

    Unattributed purchases are grouped under a null campaign, so each purchase counts exactly once.
    """
    # The substring filter is pushed down to the Parquet reader, so most rows skip the regular expression.
    landing_events = read_user_activity(spark, data_dir).filter(
        F.col("url").contains(f"{CAMPAIGN_PARAMETER}=")
    )
    campaign = F.lower(extract_query_parameter(F.col("url"), CAMPAIGN_PARAMETER)).alias(
        "campaign"
    )
    touches = deduplicate_events(landing_events, "user_id", "ts", campaign).filter(
        F.col("campaign") != ""
    )
    purchases = get_purchases(
        read_table(spark, data_dir, "activity_log"), "user_id", "ts"
    )
    attributed = asof_join(
        purchases,
        touches,
        ["user_id"],
        "ts",
        "ts",
        prefer=F.col("event_id"),
        tolerance=timedelta(days=days),
    )
    return attributed.groupBy(F.col("match.campaign").alias("campaign")).agg(
        *purchase_totals()
    )
