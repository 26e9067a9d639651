SELECT event_id, user_id, ts, count(*) OVER span AS n_events_24h,
       coalesce(sum(CASE WHEN event_type = 'purchase' THEN amount END) OVER span, 0)::DOUBLE AS spend_24h,
       max(load_ms) OVER span AS max_load_ms_24h
FROM (SELECT DISTINCT * FROM activity_log WHERE user_id IS NOT NULL AND ts IS NOT NULL)
WINDOW span AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
