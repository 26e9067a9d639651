WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER in_order + INTERVAL 30 MINUTES, true) AS starts,
           lag(event_type) OVER in_order AS type_before
    FROM (SELECT DISTINCT * FROM activity_log WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, event_id)
), steps AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS session_no
    FROM marked
    WHERE starts OR event_type <> type_before
), paths AS (
    SELECT user_id, session_no, event_type AS step_1, lead(event_type, 1) OVER in_order AS step_2,
           lead(event_type, 2) OVER in_order AS step_3, lead(event_type, 3) OVER in_order AS step_4
    FROM steps
    WINDOW in_order AS (PARTITION BY user_id, session_no ORDER BY ts, event_id)
)
SELECT row_number() OVER (ORDER BY count(*) DESC, step_1, step_2, step_3, step_4)::INTEGER AS rank,
       step_1, step_2, step_3, step_4, count(*) AS n_times, count(DISTINCT (user_id, session_no)) AS n_sessions
FROM paths
WHERE step_4 IS NOT NULL
GROUP BY step_1, step_2, step_3, step_4
QUALIFY rank <= 50
