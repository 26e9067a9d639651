"""Tests with hand-computed expected results, to catch bugs that a job and its reference SQL share."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, time_at, make_event, write_tables
from tillwright.jobs import JOBS
from tillwright.plans.engagement.segments import SEGMENTS
from tillwright.plans.models.price_response import predict_units
from tillwright.sources.tables import create_small_dataframe


def day(offset):
    return time_at(days=offset).date()


def make_price_record(price_id, product_id, valid_from, amount):
    amount = amount and Decimal(amount)
    return {
        "price_id": price_id,
        "product_id": product_id,
        "valid_from": valid_from,
        "price": amount,
    }


def make_purchase_event(event_id, event_time, amount=None, **columns):
    return make_event(
        event_id,
        event_time,
        event_type="purchase",
        amount=amount and Decimal(amount),
        **columns,
    )


def visits(*users_and_days):
    return [
        make_event(n, time_at(days=offset), user_id=user)
        for n, (user, offset) in enumerate(users_and_days)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, options=None, **tables):
        return JOBS[name](
            spark, write_tables(tmp_path / "input", **tables), **options or {}
        )

    return run_job


def test_stock_cover_reports_stockouts_and_counts_only_days_covered_by_log(run):
    stock_levels = [(1, 10), (1, 2), (3, 5), (4, -1)]
    sales = [
        make_purchase_event(1, time_at(0), product_id=1),
        make_purchase_event(2, time_at(days=3), product_id=1),
    ]
    sales += [make_purchase_event(3, time_at(0), -5, product_id=1)]
    sales += [
        make_purchase_event(4, time_at(0), product_id=2),
        make_purchase_event(5, time_at(0), product_id=4),
        make_purchase_event(6, time_at(days=4), product_id=3),
    ]
    cover_df = run(
        "stock_cover_days",
        stock_snapshots=[
            {"snapshot_date": day(4), "product_id": product, "on_hand": n}
            for product, n in stock_levels
        ],
        activity_log=[*sales, sales[0]],
        purchase_quantities=[
            {"event_id": 1, "quantity": 5},
            {"event_id": 4, "quantity": 0},
        ],
    )
    # Product 1 sold 6 units over the 4 days in the log, so 12 units on hand give 8 days of cover.
    expected = [(1, 12, 6, 8.0), (2, 0, 1, 0.0), (3, 5, 0, None), (4, -1, 1, 0.0)]
    assert_same_rows(cover_df, [(day(4), *row) for row in expected])


def test_funnel_requires_steps_in_order_within_one_week(run):
    steps = [(1, "view", 0), (1, "click", 1), (1, "cart", 3), (1, "purchase", 7 * 1440)]
    steps += [(2, "click", 0), (2, "view", 0), (4, "cart", 0)]
    steps += [(3, "view", 0), (3, "click", 3), (3, "cart", 7 * 1440 + 1)]
    events = [
        make_event(n, time_at(minute), user_id=user, event_type=event_type)
        for n, (user, event_type, minute) in enumerate(steps)
    ]
    funnel_df = run("purchase_funnel", activity_log=events).select(
        "step", "n_users", "avg_seconds"
    )
    assert_same_rows(
        funnel_df, [(1, 3, 0.0), (2, 2, 120.0), (3, 1, 180.0), (4, 1, 604_800.0)]
    )


def test_retention_and_user_flows_track_reactivated_users(run):
    events = visits((1, 0), (1, 6), (1, 7), (2, 0), (2, 21), (3, 13))
    first_cohort = [
        (day(0), offset, 2, n, n / 2) for offset, n in enumerate([2, 1, 0, 1])
    ]
    second_cohort = [
        (day(7), offset, 1, n, float(n)) for offset, n in enumerate([1, 0, 0])
    ]
    assert_same_rows(
        run("weekly_retention", activity_log=events), first_cohort + second_cohort
    )
    expected_flows = [
        (day(0), 2, 0, 0, 0),
        (day(7), 1, 1, 0, 1),
        (day(14), 0, 0, 0, 2),
        (day(21), 0, 0, 1, 0),
    ]
    assert_same_rows(run("weekly_user_flows", activity_log=events), expected_flows)


def test_user_counts_as_active_for_seven_days(run):
    active_users_df = run(
        "rolling_active_users", activity_log=visits((1, 0), (1, 1), (2, 8))
    )
    inactive_days = [(day(n), 0, 0, 1, 1) for n in range(2, 8)]
    assert_same_rows(
        active_users_df,
        [
            (day(0), 1, 1, 1, 1),
            (day(1), 0, 1, 1, 1),
            *inactive_days,
            (day(8), 1, 1, 1, 2),
        ],
    )


def test_daily_prices_are_forward_filled_and_time_weighted(run):
    changes = [
        make_price_record(1, 1, time_at(days=-9), 10),
        make_price_record(2, 1, time_at(hours=18), 99),
        make_price_record(3, 1, time_at(hours=18), 30),
    ]
    prices_df = run(
        "daily_price_series",
        {"last_day": day(2)},
        price_changes=[*changes, make_price_record(4, 1, time_at(hours=60), None)],
    )
    expected = [
        (1, day(0), Decimal(30), 15.0),
        (1, day(1), Decimal(30), 30.0),
        (1, day(2), None, 30.0),
    ]
    assert_same_rows(prices_df.drop("n_changes"), expected)


def test_paths_collapse_consecutive_duplicates_and_stop_at_session_boundary(run):
    steps = [(0, "a"), (1, "a"), (2, "b"), (32, "c"), (33, "d"), (34, "e"), (65, "f")]
    events = [
        make_event(minute, time_at(minute), user_id=1, event_type=event_type)
        for minute, event_type in steps
    ]
    assert_same_rows(
        run("top_session_paths", activity_log=events),
        [(1, *"abcd", 1, 1), (2, *"bcde", 1, 1)],
    )


def test_promotion_calendar_reports_max_discount_per_interval(run):
    offers = [
        (0, time_at(30), 10),
        (10, time_at(20), 25),
        (25, time_at(40), 10),
        (50, None, 5),
        (60, time_at(60), 90),
    ]
    promotions = [
        {
            "promo_id": start,
            "product_id": 1,
            "starts_at": time_at(start),
            "ends_at": end,
            "percent_off": percent_off,
        }
        for start, end, percent_off in offers
    ]
    expected = [
        (1, 10, time_at(0), time_at(10)),
        (1, 25, time_at(10), time_at(20)),
        (1, 10, time_at(20), time_at(40)),
        (1, 5, time_at(50), None),
    ]
    assert_same_rows(run("promotion_calendar", promotions=promotions), expected)


def test_status_transitions_use_earliest_export_of_each_status(run):
    statuses = [
        (1, 0, "open"),
        (1, 1, "open"),
        (1, 4, "paid"),
        (2, 0, "open"),
        (2, 2, "PAID"),
        (2, 3, "lost"),
    ]
    lines = [
        {
            "line_id": n,
            "exported_at": time_at(hours=hour),
            "raw_line": f"{order},,2024-01-01,{status},1,",
        }
        for n, (order, hour, status) in enumerate(statuses)
    ]
    assert_same_rows(
        run("order_status_transitions", order_exports=lines), [("open", "paid", 2, 3.0)]
    )


def test_anomaly_baseline_uses_same_hour_of_previous_days(run):
    events = [
        make_event(100 * offset + n, time_at(days=offset))
        for offset, count in enumerate([1, 3, 7])
        for n in range(count)
    ]
    anomalies_df = run(
        "hourly_traffic_anomalies", {"baseline_days": 2}, activity_log=events
    )
    assert_same_rows(
        anomalies_df, [(time_at(days=2), 7, 2.0, math.sqrt(2), 5 / math.sqrt(2), True)]
    )


def test_lag_is_measured_against_strictly_earlier_arrivals(run):
    times = [(20, 20), (0, 20), (18, 21), (5, 22), (99, 23), (21, 24)]
    events = [
        make_event(n, time_at(event_minute), received_at=time_at(arrival_minute))
        for n, (event_minute, arrival_minute) in enumerate(times)
    ]
    assert_same_rows(
        run("arrival_delay_report", activity_log=events),
        [(day(0), 5, 2, 2, 1, 0, 0, 900.0)],
    )


def test_monthly_growth_uses_calendar_months(run):
    order_totals = [
        (datetime(1996, 2, 9), 10.0),
        (datetime(1996, 12, 1), 4.0),
        (datetime(1997, 2, 28), 25.0),
    ]
    orders = [
        {
            "o_orderkey": order_date.day,
            "o_custkey": 1,
            "o_orderdate": order_date,
            "o_totalprice": total,
        }
        for order_date, total in order_totals
    ]
    growth_df = run(
        "monthly_revenue_growth",
        orders=orders,
        customer=[{"c_custkey": 1, "c_nationkey": 1}],
        nation=[{"n_nationkey": 1, "n_name": "N"}],
    )
    expected = [
        ("N", date(1997, 1, 1), 0.0, 4.0, 0.0, None),
        ("N", date(1997, 2, 1), 25.0, 29.0, 25.0, 2.5),
    ]
    assert_same_rows(growth_df.filter("month_start >= '1997-01-01'"), expected)
    assert growth_df.count() == 13


def test_buyer_segments_score_ties_equally_and_do_not_count_refunds_as_purchases(
    run, store
):
    purchases = [(1, 0, 10), (1, 5, None), (1, 9, -4), (2, 5, 6), (3, 7, 1), (4, 0, -3)]
    events = [
        make_purchase_event(n, time_at(minute), amount, user_id=user)
        for n, (user, minute, amount) in enumerate(purchases)
    ]
    expected = [
        (1, time_at(5), 2, 6.0, 1, 4, 2, "142"),
        (2, time_at(5), 1, 6.0, 1, 1, 2, "112"),
    ]
    expected += [(3, time_at(7), 1, 1.0, 4, 1, 1, "411")]
    for _ in range(2):
        assert_same_rows(
            run(
                "score_buyer_segments",
                {"output_dir": str(store.root)},
                activity_log=2 * events,
            ),
            expected,
        )
    assert_same_rows(
        store.read(SEGMENTS), [("142", 1, 6.0), ("112", 1, 6.0), ("411", 1, 1.0)]
    )


def test_price_response_uses_price_at_midnight_and_scores_new_prices(spark, run, store):
    models_df = run(
        "fit_price_response",
        {"output_dir": str(store.root), "last_day": day(3)},
        products=[{"product_id": 1}, {"product_id": 2, "category_id": 7}],
        price_changes=[
            make_price_record(1, 1, time_at(0), 10),
            make_price_record(2, 1, time_at(1, days=1), 20),
            make_price_record(3, 2, time_at(days=2), 3),
        ],
        activity_log=[
            make_purchase_event(1, time_at(5, days=1), product_id=1),
            make_purchase_event(2, time_at(days=3), product_id=1),
        ],
        purchase_quantities=[{"event_id": 1, "quantity": 5}],
    )
    # Product 1 sells 2.5 units a day at price 10 and 0.5 at price 20, so 2 fewer each time the price doubles.
    slope = -2 / math.log(2)
    assert_same_rows(
        models_df,
        [
            (None, 1, 4, 1.5, round(slope, 6), round(slope / 1.5, 6)),
            (7, 1, 2, 0.0, None, None),
        ],
    )
    new_prices_df = create_small_dataframe(
        spark, [(1, 5.0), (2, 5.0), (3, 5.0)], "product_id bigint, price double"
    )
    assert_same_rows(
        predict_units(store, new_prices_df),
        [(1, 5.0, 4.5), (2, 5.0, 0.0), (3, 5.0, None)],
    )
