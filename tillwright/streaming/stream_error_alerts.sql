WITH RECURSIVE bursts AS (
    SELECT DISTINCT device_id, ts AS alert_ts,
           count(*) OVER (PARTITION BY device_id ORDER BY ts RANGE INTERVAL 5 MINUTES PRECEDING) AS n_errors
    FROM (SELECT DISTINCT * FROM activity_log WHERE received_at BETWEEN ts AND ts + INTERVAL 10 MINUTES)
    WHERE event_type = 'error' AND device_id IS NOT NULL
    QUALIFY n_errors >= 3
), alerts AS (
    SELECT device_id, min(alert_ts) AS alert_ts FROM bursts GROUP BY device_id
    UNION ALL
    SELECT b.device_id, min(b.alert_ts)
    FROM alerts a
    JOIN bursts b ON b.device_id = a.device_id AND b.alert_ts >= a.alert_ts + INTERVAL 10 MINUTES
    GROUP BY b.device_id
)
SELECT device_id, alert_ts, n_errors FROM alerts JOIN bursts USING (device_id, alert_ts)
