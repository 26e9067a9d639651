"""Registry of jobs by name, for the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwright.plans.accounts import current, erasure, history, identity
from tillwright.plans.catalogue import prices, products, stock
from tillwright.plans.engagement import campaigns, segments, sessions, users
from tillwright.plans.loads import (
    collector,
    compaction,
    daily_metrics,
    order_exports,
    publishing,
)
from tillwright.plans.models import (
    departments,
    forecast,
    price_response,
    recommendations,
    returning,
)
from tillwright.plans.quality import gate, keys, profiles
from tillwright.plans.sales import baskets, fulfilment, order_facts, revenue
from tillwright.plans.search import clusters, keywords, neighbors
from tillwright.plans.traffic import health, totals
from tillwright.streaming import alerts, conversions, events, upserts, windows

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        current.merge_account_changes,
        erasure.erase_closed_accounts,
        history.build_account_history,
        history.revenue_by_tier_at_purchase,
        identity.identity_clusters,
        identity.attribute_anonymous_events,
        prices.price_at_event,
        prices.daily_price_series,
        prices.promotion_purchases,
        prices.promotion_calendar,
        products.category_tree_revenue,
        products.tag_event_pivot,
        products.product_browse_rank,
        stock.stock_snapshot_diff,
        stock.stock_value_by_warehouse,
        stock.stock_cover_days,
        campaigns.campaign_attribution,
        sessions.user_sessions,
        sessions.top_session_paths,
        sessions.peak_concurrent_sessions,
        users.rolling_user_activity,
        users.purchase_funnel,
        users.weekly_retention,
        users.weekly_user_flows,
        users.rolling_active_users,
        users.active_users_approx,
        segments.score_buyer_segments,
        collector.ingest_collector_lines,
        daily_metrics.refresh_daily_metrics,
        order_exports.load_order_exports,
        publishing.publish_activity_by_day,
        compaction.compact_activity_files,
        departments.predict_product_department,
        forecast.forecast_hourly_traffic,
        recommendations.recommend_products,
        returning.predict_returning_users,
        price_response.fit_price_response,
        gate.validate_activity_batches,
        keys.key_violations,
        profiles.profile_activity,
        profiles.profile_activity_approx,
        profiles.hot_keys_approx,
        profiles.props_key_drift,
        baskets.parts_bought_together,
        order_facts.build_order_facts,
        fulfilment.order_status_transitions,
        revenue.revenue_by_region,
        revenue.revenue_subtotals,
        revenue.top_customers_per_nation,
        revenue.monthly_revenue_growth,
        clusters.product_vector_clusters,
        neighbors.nearest_products_exact,
        neighbors.nearest_products_approx,
        neighbors.similar_products_approx,
        keywords.search_products_by_keyword,
        health.hourly_traffic_anomalies,
        health.arrival_delay_report,
        health.load_time_quantiles_approx,
        totals.hourly_event_buckets,
        totals.sliding_activity_buckets,
        totals.activity_cube,
        alerts.stream_error_alerts,
        conversions.stream_view_purchase_pairs,
        conversions.stream_abandoned_carts,
        events.stream_dedup_events,
        upserts.stream_category_revenue,
        upserts.stream_account_upserts,
        windows.stream_hourly_windows,
        windows.stream_trending_products,
        windows.stream_device_sessions,
    )
}
