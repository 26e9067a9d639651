WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 30 MINUTES, true) AS starts
    FROM (SELECT DISTINCT * FROM activity_log WHERE received_at BETWEEN ts AND ts + INTERVAL 10 MINUTES)
    WHERE device_id IS NOT NULL
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY device_id ORDER BY ts) AS session_no FROM marked
)
SELECT device_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
       count(*) FILTER (event_type = 'purchase') AS n_purchases,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DOUBLE AS revenue
FROM numbered
GROUP BY device_id, session_no
