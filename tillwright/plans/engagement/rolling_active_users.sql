WITH active AS (
    SELECT DISTINCT user_id, ts::DATE AS active_on, min(ts::DATE) OVER (PARTITION BY user_id) AS first_on
    FROM activity_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY))::DATE AS activity_date FROM active
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (first_on = activity_date) AS new_users,
       count(DISTINCT user_id) FILTER (active_on = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (active_on > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM calendar
LEFT JOIN active ON active_on BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
