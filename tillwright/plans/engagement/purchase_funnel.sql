WITH RECURSIVE steps(step, event_type) AS (
    VALUES (1, 'view'), (2, 'click'), (3, 'cart'), (4, 'purchase')
), reached AS (
    SELECT 1 AS step, user_id, min(ts) AS began, min(ts) AS reached_at
    FROM activity_log
    WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id
    UNION ALL
    SELECT s.step, r.user_id, r.began, min(a.ts)
    FROM reached r
    JOIN steps s ON s.step = r.step + 1
    JOIN activity_log a ON a.user_id = r.user_id AND a.event_type = s.event_type
    WHERE a.ts > r.reached_at AND a.ts <= r.began + INTERVAL 7 DAYS
    GROUP BY s.step, r.user_id, r.began
)
SELECT step, event_type, count(user_id) AS n_users,
       n_users / nullif((SELECT count(*) FROM reached WHERE step = 1), 0) AS conversion,
       avg(epoch_us(reached_at) - epoch_us(began)) / 1e6 AS avg_seconds
FROM steps
LEFT JOIN reached USING (step)
GROUP BY step, event_type
