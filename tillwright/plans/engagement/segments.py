"""RFM (recency, frequency, monetary value) segmentation of buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.money import sum_cents
from tillwright.functions.times import to_epoch_micros
from tillwright.operators.ranking import with_quantile_buckets
from tillwright.plans.shop import get_purchases
from tillwright.sources.scratch import discard, materialize
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import read_table

BUYER_SCORES = Table(
    "buyer_scores",
    """user_id bigint, last_sale timestamp_ntz, n_sales bigint, spend double,
    recency_score int, frequency_score int, spend_score int, segment string""",
)
SEGMENTS = Table("buyer_segments", "segment string, n_buyers bigint, spend double")


def score_buyer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend, and store the segments for marketing.

    A score is the value's quintile among all buyers, and ties get the same score. Refunds reduce spend
    but do not count as sales. The segment is the three scores concatenated. Each run overwrites the
    scores and the totals per segment in one commit.
    """
    activity = read_table(spark, data_dir, "activity_log").dropna(
        subset=["user_id", "ts"]
    )
    sale_time = F.when(F.zeroifnull("cents") >= 0, F.col("ts"))
    aggregates = (
        F.max(sale_time).alias("last_sale"),
        F.count(sale_time).alias("n_sales"),
        F.sum("cents").alias("cents"),
    )
    users = get_purchases(activity, "user_id", "ts").groupBy("user_id").agg(*aggregates)
    buyers = materialize(users.filter(F.col("n_sales") > 0).fillna(0, ["cents"]))

    measures = {
        "recency_score": to_epoch_micros("last_sale"),
        "frequency_score": F.col("n_sales"),
        "spend_score": F.col("cents"),
    }
    scored = with_quantile_buckets(buyers, measures, n_grades=5).withColumn(
        "segment", F.concat_ws("", *measures)
    )
    segments = scored.groupBy("segment").agg(
        F.count("*").alias("n_buyers"), sum_cents("cents").alias("spend")
    )
    store = TableStore(spark, output_dir)
    with store.transaction() as tx:
        tx.replace(BUYER_SCORES, scored.withColumn("spend", F.col("cents") / 100))
        tx.replace(SEGMENTS, segments)
    discard(buyers)
    store.retire(BUYER_SCORES)
    store.retire(SEGMENTS)
    return store.read(BUYER_SCORES)
