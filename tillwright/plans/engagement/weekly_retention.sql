WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS week_start
    FROM activity_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), members AS (
    SELECT user_id, min(week_start) AS cohort_week,
           unnest(generate_series(0, ((SELECT max(week_start) FROM active) - min(week_start)) // 7))::INTEGER
               AS week_offset
    FROM active
    GROUP BY user_id
)
SELECT cohort_week, week_offset, count(*) AS cohort_size, count(a.user_id) AS n_active,
       n_active / cohort_size AS retention
FROM members m
LEFT JOIN active a ON a.user_id = m.user_id AND a.week_start = cohort_week + 7 * week_offset
GROUP BY cohort_week, week_offset
