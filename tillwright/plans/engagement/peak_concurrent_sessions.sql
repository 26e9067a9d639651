WITH marked AS (
    SELECT ts, coalesce(ts > lag(ts) OVER in_order + INTERVAL 30 MINUTES, true) AS is_first,
           coalesce(lead(ts) OVER in_order > ts + INTERVAL 30 MINUTES, true) AS is_last
    FROM (SELECT DISTINCT device_id, ts FROM activity_log WHERE device_id IS NOT NULL AND ts IS NOT NULL)
    WINDOW in_order AS (PARTITION BY device_id ORDER BY ts)
), changes AS (
    SELECT ts AS instant, 1 AS delta FROM marked WHERE is_first
    UNION ALL
    SELECT ts + INTERVAL 30 MINUTES, -1 FROM marked WHERE is_last
    UNION ALL
    SELECT DISTINCT date_trunc('hour', ts) + INTERVAL 1 HOUR, 0 FROM marked
), levels AS (
    SELECT *, sum(delta) OVER (ORDER BY instant)::BIGINT AS n_open FROM changes
)
SELECT date_trunc('hour', instant) AS hour_start, max(n_open) AS peak_sessions,
       first(instant ORDER BY n_open DESC, instant) AS peak_at, count(*) FILTER (delta = 1) AS n_started
FROM levels
GROUP BY hour_start
HAVING max(n_open) > 0
