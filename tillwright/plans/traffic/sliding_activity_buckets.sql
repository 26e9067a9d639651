WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT * FROM activity_log WHERE ts IS NOT NULL AND product_id IS NOT NULL)
)
SELECT product_id, window_start, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (event_type = 'purchase') AS n_purchases,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DOUBLE AS revenue
FROM windowed
GROUP BY product_id, window_start
