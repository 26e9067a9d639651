SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, event_type,
       count(*) AS n_events, sum(amount)::DOUBLE AS total_amount, max(load_ms) AS max_load_ms
FROM (SELECT DISTINCT * FROM activity_log WHERE received_at BETWEEN ts AND ts + INTERVAL 10 MINUTES)
GROUP BY ALL
