WITH described AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, event_type, category_id, user_id, amount
    FROM (SELECT DISTINCT * FROM activity_log)
    LEFT JOIN products USING (product_id)
)
SELECT grouping(week_start, event_type, category_id)::INTEGER AS level, week_start, event_type, category_id,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users, sum(amount)::DOUBLE AS total_amount
FROM described
GROUP BY CUBE (week_start, event_type, category_id)
HAVING count(*) > 0
