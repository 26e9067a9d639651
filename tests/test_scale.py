"""Tests for the query plan properties needed to scale to large, skewed data."""

import re
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillwright.functions.times import (
    DAY,
    from_epoch_micros,
    to_epoch_micros,
    is_on_dates,
)
from tillwright.operators import baskets
from tillwright.operators.baskets import top_partners
from tillwright.operators.intervals import aggregate_by_period
from tillwright.operators.joins import lookup_join
from tillwright.operators.ordered import (
    SLICE_SECONDS_CONF,
    RunningAggregate,
    RollingAggregate,
    with_lags,
    with_running_aggregates,
    with_rolling_aggregates,
)
from tillwright.operators.ranking import top_k_per_group
from tillwright.operators.sessions import with_session_no
from tillwright.plans.engagement.campaigns import campaign_attribution
from tillwright.plans.sales.revenue import revenue_by_region
from tillwright.session import session_settings
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import read_table, create_small_dataframe

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def create_hot_key_df(spark, n_rows, interval_micros=10**7):
    """Create evenly spaced rows sharing a single key that the optimizer cannot constant-fold."""
    key = F.least("id", F.lit(0))
    time = from_epoch_micros(F.col("id") * interval_micros)
    return spark.range(n_rows).select("id", key.alias("key"), time.alias("time"))


def is_distributed_across_tasks(df, column):
    """Return whether every partition holds less than a quarter of the column's non-null values."""
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).agg(F.count(column)).collect()
    ]
    return max(partition_sizes) < sum(partition_sizes) / 4


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dirs, capsys):
    plan = get_query_plan(campaign_attribution(spark, data_dirs["sf0.001"]), capsys)
    assert (
        "EqualTo(event_type,purchase)" in plan
        and "StringContains(url,utm_campaign=)" in plan
    )
    assert "props" not in plan
    plan = get_query_plan(revenue_by_region(spark, data_dirs["sf0.001"]), capsys)
    assert (
        "GreaterThanOrEqual(o_orderdate,1997-01-01" in plan and "l_shipdate" not in plan
    )


def test_top_k_applies_partial_group_limit_before_shuffle(spark, capsys):
    plan = get_query_plan(
        top_k_per_group(create_hot_key_df(spark, 10), ["key"], ["id"], 3), capsys
    )
    assert re.search(r"row_number\(\), 3, Partial", plan)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, capsys):
    skewed_df = spark.range(200_000, numPartitions=8).select(
        "id", F.expr("if(id % 2 = 0, 0, id) AS key")
    )
    summary_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF | skew_join_conf):
        ages_df = (
            lookup_join(skewed_df, summary_df, "key")
            .groupBy("key")
            .agg(F.max(F.col("id") - F.col("first")).alias("age"))
        )
        result_df = ages_df.filter("age > 0")
        assert result_df.collect() == [(0, 199_998)]
        assert "skew=true" in get_query_plan(result_df, capsys)


@pytest.mark.parametrize(
    ("micros_apart", "settings"),
    [(10**7, {}), (1000, {}), (1000, {SLICE_SECONDS_CONF: "1"})],
)
def test_hot_key_windows_are_distributed_across_tasks(spark, micros_apart, settings):
    df = create_hot_key_df(spark, 80_000, micros_apart)
    value = F.col("id")
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF | settings):
        assert is_distributed_across_tasks(
            with_running_aggregates(
                df,
                ["key"],
                to_epoch_micros("time"),
                {"result": RunningAggregate(F.sum, value)},
            ),
            "result",
        )
        assert is_distributed_across_tasks(
            with_lags(df, ["key"], to_epoch_micros("time"), value), "previous"
        )
        assert is_distributed_across_tasks(
            with_rolling_aggregates(
                df, ["key"], "time", DAY, {"result": RollingAggregate(F.sum, value)}
            ),
            "result",
        )


def test_splitting_burst_into_finer_slices_preserves_window_results(spark):
    df = create_hot_key_df(spark, 80_000, 1000)
    one = F.lit(1)
    window_size = timedelta(seconds=30)
    results = {
        "result = id + 1": with_running_aggregates(
            df,
            ["key"],
            to_epoch_micros("time"),
            {"result": RunningAggregate(F.sum, one)},
        ),
        "previous <=> nullif(id - 1, -1)": with_lags(
            df, ["key"], to_epoch_micros("time"), F.col("id")
        ),
        "result = least(id, 30000) + 1": with_rolling_aggregates(
            df, ["key"], "time", window_size, {"result": RollingAggregate(F.sum, one)}
        ),
    }
    assert [
        result_df.filter(predicate).count() for predicate, result_df in results.items()
    ] == [80_000] * 3


def test_single_long_session_is_distributed_across_tasks(spark):
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        sessionized_df = with_session_no(
            create_hot_key_df(spark, 80_000), "key", "time", timedelta(minutes=30)
        )
        assert is_distributed_across_tasks(sessionized_df, "session_no")


def test_huge_basket_avoids_pair_explosion_when_items_differ_in_large_basket_membership(
    spark,
):
    # 50,625 items on a 4D grid: one basket containing every item, plus one basket per grid line.
    grid_line_exprs = ", ".join(
        f"(id - id div {15**axis} % 15 * {15**axis}) * 4 + {axis}" for axis in range(4)
    )
    basket_items_df = spark.range(15**4).selectExpr(
        "id", f"explode(array(-1, {grid_line_exprs})) AS basket"
    )
    partners_df = top_partners(basket_items_df, "basket", "id", k=3, small_basket=10)
    assert partners_df.groupBy("n_baskets").count().collect() == [(2, 3 * 15**4)]


def test_overlapping_large_baskets_give_exact_results_without_materializing_all_pairs(
    spark, monkeypatch
):
    membership = np.random.default_rng(0).random((30, 1000)) < 0.5
    materialized_counts = []

    def materialize_and_count(df):
        # The operator deletes its intermediate results on return, so count each one as it is materialized.
        materialized_df = materialize(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(baskets, "materialize", materialize_and_count)
    monkeypatch.setattr(baskets, "BLOCK_CLASSES", 400)
    membership = np.vstack(
        [membership, *[np.arange(1000) // 4 == n for n in range(20)] * 5]
    )
    partners_df = top_partners(
        create_small_dataframe(
            spark, np.argwhere(membership).tolist(), "basket long, item long"
        ),
        "basket",
        "item",
        3,
    )
    cooccurrences = (
        membership.T.astype(int) @ membership * (1 - np.eye(1000, dtype=int))
    )
    top_partner_ids = (-cooccurrences).argsort(axis=1, kind="stable")[:, :3]
    expected = [
        (item, index + 1, partner, cooccurrences[item, partner])
        for (item, index), partner in np.ndenumerate(top_partner_ids)
    ]
    assert_same_rows(partners_df.drop("confidence", "lift"), expected)
    assert max(materialized_counts) < 20 * 1000


def test_overlapping_periods_on_hot_key_avoid_join_explosion(spark):
    points_df = create_hot_key_df(spark, 60_000).withColumn(
        "member", F.col("id") % 1000
    )
    periods_df = create_hot_key_df(spark, 30_000).withColumn(
        "end", F.col("time") + F.lit(timedelta(seconds=300_000))
    )
    column_names = {
        "key": "key",
        "time": "time",
        "member": "member",
        "period_id": "id",
        "start": "time",
        "end": "end",
    }
    totals_df = aggregate_by_period(points_df, periods_df, sums=[], **column_names)
    assert totals_df.groupBy("n_points", "n_members").count().collect() == [
        (30_000, 1000, 30_000)
    ]


def test_date_filter_is_pushed_down_to_scan(spark, data_dirs, capsys):
    activity_df = read_table(spark, data_dirs["sf0.001"], "activity_log")
    plan = get_query_plan(
        activity_df.filter(is_on_dates("ts", [date(2024, 1, 2), None])), capsys
    )
    assert re.search(
        r"PushedFilters: .*IsNull\(ts\).*GreaterThanOrEqual\(ts,2024-01-02.*LessThan\(ts,2024-01-03",
        plan,
    )
