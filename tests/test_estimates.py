"""Tests that approximate jobs match brute-force results within their error bounds."""

import bisect

import numpy as np
import pytest

from tests.support import assert_same_rows, run_sql
from tillwright.plans.catalogue.products import product_browse_rank
from tillwright.plans.engagement.users import (
    DAILY_SKETCHES,
    active_users_approx,
    combine_daily_sketches,
)
from tillwright.plans.quality.profiles import hot_keys_approx, profile_activity_approx
from tillwright.plans.traffic.health import load_time_quantiles_approx

pytestmark = pytest.mark.parametrize("tables", ["sf0.1", "awkward", "empty"])


def is_near_quantile(value, sorted_values, q, rank_error):
    """Return whether ``value`` occurs at a 1-based rank within ``rank_error * n + 1`` of ``q * n``."""
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    n = len(sorted_values)
    return (
        min_rank <= max_rank
        and min_rank <= q * n + rank_error * n + 1
        and max_rank >= q * n - rank_error * n - 1
    )


def test_active_user_counts_are_within_tolerance_at_every_grain(
    spark, data_dirs, store, tables
):
    exact_rows = run_sql(
        data_dirs[tables],
        """SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, ts)::DATE END,
                  count(DISTINCT ts::DATE), count(DISTINCT user_id)
           FROM activity_log, unnest(['day', 'week', 'month', 'all']) grains(grain)
           WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL""",
    )
    rows = active_users_approx(spark, data_dirs[tables], str(store.root)).collect()
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in exact_rows])
    exact_user_counts = {row[:2]: row[3] for row in exact_rows}
    for row in rows:
        assert row.approx_users == pytest.approx(
            exact_user_counts[row[:2]], rel=0.05, abs=2
        )
    assert_same_rows(combine_daily_sketches(store.read(DAILY_SKETCHES)), rows)


def test_load_time_quantiles_are_within_rank_error(spark, data_dirs, tables):
    groups = run_sql(
        data_dirs[tables],
        """SELECT ts::DATE, event_type, list(load_ms ORDER BY load_ms)
           FROM (SELECT DISTINCT * FROM activity_log WHERE ts IS NOT NULL AND load_ms >= 0) GROUP BY ALL""",
    )
    load_times_by_group = {group[:2]: group[2] for group in groups}
    for row in load_time_quantiles_approx(spark, data_dirs[tables]).collect():
        sorted_times = load_times_by_group.pop(row[:2])
        assert (row.n_events, row.max_ms) == (len(sorted_times), sorted_times[-1])
        assert row.p50_ms <= row.p95_ms <= row.p99_ms <= row.max_ms
        assert all(
            is_near_quantile(row[f"p{p}_ms"], sorted_times, p / 100, 0.002)
            for p in (50, 95, 99)
        )
    assert not load_times_by_group


def test_approximate_profile_is_within_tolerance_for_every_column(
    spark, data_dirs, tables
):
    dtypes = {
        name: dtype
        for name, dtype, *_ in run_sql(data_dirs[tables], "DESCRIBE activity_log")
    }
    for row in profile_activity_approx(spark, data_dirs[tables]).collect():
        name = row.column_name
        value_expr = {"VARCHAR": "length", "TIMESTAMP": "epoch_us"}.get(
            dtypes.pop(name), ""
        ) + f"({name})::DOUBLE"
        sql = f"SELECT count(*), count(DISTINCT {name}), list({value_expr}) FILTER ({name} IS NOT NULL) FROM activity_log"
        [(n_rows, n_distinct, values)] = run_sql(data_dirs[tables], sql)
        sorted_values = sorted(values or [])
        assert (row.n_rows, row.n_nulls) == (n_rows, n_rows - len(sorted_values))
        assert row.approx_distinct == pytest.approx(n_distinct, rel=0.05, abs=2)
        if sorted_values:
            assert (row.min_value, row.max_value) == (
                sorted_values[0],
                sorted_values[-1],
            )
            assert all(
                is_near_quantile(row[f"p{p}"], sorted_values, p / 100, 0.01)
                for p in (25, 50, 75)
            )
        else:
            assert row[4:] == (None,) * 5
    assert not dtypes


def test_hot_keys_include_all_heavy_hitters_and_exclude_infrequent_keys(
    spark, data_dirs, tables
):
    rows = hot_keys_approx(spark, data_dirs[tables]).collect()
    for name in ("user_id", "device_id", "product_id"):
        sql = f"SELECT {name}, count(*) FROM activity_log WHERE {name} IS NOT NULL GROUP BY ALL"
        counts = dict(run_sql(data_dirs[tables], sql))
        total, reported = sum(counts.values()), [
            row for row in rows if row.column_name == name
        ]
        assert {key for key, n in counts.items() if n >= 0.01 * total} <= {
            row.key_id for row in reported
        }
        for row in reported:
            assert row.n_values == total and counts[row.key_id] >= 0.005 * total
            assert abs(row.approx_rows - counts[row.key_id]) <= max(1, 0.002 * total)


def test_browse_rank_is_within_tolerance_of_exact_pagerank(spark, data_dirs, tables):
    transitions = run_sql(
        data_dirs[tables],
        """SELECT lag(product_id) OVER in_order AS source, product_id
           FROM (SELECT DISTINCT * FROM activity_log WHERE event_type = 'view'
                 AND device_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL)
           WINDOW in_order AS (PARTITION BY device_id ORDER BY ts, event_id)
           QUALIFY source <> product_id AND ts <= lag(ts) OVER in_order + INTERVAL 30 MINUTES""",
    )
    ids, node_indices = np.unique(
        np.array(transitions, dtype=np.int64).reshape(-1, 2), return_inverse=True
    )
    counts = np.zeros((len(ids), len(ids)))
    np.add.at(counts, tuple(node_indices.reshape(-1, 2).T), 1)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    scores = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition_matrix.T, np.ones(len(ids))
    )

    rows = sorted(product_browse_rank(spark, data_dirs[tables]).collect())
    assert [row[:3] for row in rows] == list(
        zip(ids, counts.sum(axis=0), counts.sum(axis=1), strict=True)
    )
    assert [row.score for row in rows] == pytest.approx(
        list(scores / scores.sum()), rel=0.001
    )
