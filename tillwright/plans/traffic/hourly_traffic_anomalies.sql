WITH counts AS (
    SELECT date_trunc('hour', ts) AS hour_start, count(DISTINCT event_id) AS n
    FROM activity_log
    WHERE ts IS NOT NULL
    GROUP BY hour_start
), series AS (
    SELECT hour_start, coalesce(n, 0) AS n_events
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counts)
    LEFT JOIN counts USING (hour_start)
), compared AS (
    SELECT *, hour_start - to_days(unnest(generate_series(1, 14))::INTEGER) AS earlier FROM series
)
SELECT c.hour_start, c.n_events, avg(b.n_events) AS baseline_mean, stddev_samp(b.n_events) AS baseline_stddev,
       (c.n_events - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
       abs(c.n_events - baseline_mean) > 3 * baseline_stddev + 1e-9 AS is_anomaly
FROM compared c
JOIN series b ON b.hour_start = c.earlier
GROUP BY c.hour_start, c.n_events
HAVING count(*) = 14
