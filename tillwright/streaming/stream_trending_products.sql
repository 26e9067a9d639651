WITH windowed AS (
    SELECT product_id, time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT * FROM activity_log WHERE received_at BETWEEN ts AND ts + INTERVAL 10 MINUTES)
    WHERE event_type = 'view' AND product_id IS NOT NULL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id)::INTEGER AS rank,
       product_id, count(*) AS n_views
FROM windowed
GROUP BY window_start, product_id
QUALIFY rank <= 3
