WITH active AS (
    SELECT user_id, list(DISTINCT date_trunc('week', ts)::DATE) AS weeks
    FROM activity_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id
), calendar AS (
    SELECT unnest(generate_series(min(list_min(weeks)), max(list_max(weeks)), INTERVAL 7 DAYS))::DATE AS week_start
    FROM active
)
SELECT week_start,
       count(*) FILTER (week_start = list_min(weeks)) AS n_new,
       count(*) FILTER (week_start IN weeks AND week_start - 7 IN weeks) AS n_retained,
       count(*) FILTER (week_start IN weeks) - n_new - n_retained AS n_revived,
       count(*) FILTER (week_start NOT IN weeks AND week_start - 7 IN weeks) AS n_lapsed
FROM calendar, active
GROUP BY week_start
