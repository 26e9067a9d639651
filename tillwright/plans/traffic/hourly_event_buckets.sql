SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, event_type,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       sum(value) FILTER (isfinite(value)) AS sum_value,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
