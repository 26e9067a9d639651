WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER in_order + INTERVAL 30 MINUTES, true) AS starts
    FROM (SELECT DISTINCT * FROM activity_log WHERE user_id IS NOT NULL AND ts IS NOT NULL)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, event_id)
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY ts, event_id)::BIGINT AS session_no FROM marked
)
SELECT user_id, session_no, min(ts) AS first_ts, max(ts) AS last_ts,
       first(event_type ORDER BY ts, event_id) AS entry_type, last(event_type ORDER BY ts, event_id) AS exit_type,
       count(*) AS n_events, count(DISTINCT product_id) AS n_products,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DOUBLE AS revenue
FROM numbered
GROUP BY user_id, session_no
