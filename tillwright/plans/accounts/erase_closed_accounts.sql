WITH closed AS (
    SELECT user_id FROM account_changes GROUP BY user_id HAVING last(op ORDER BY changed_at, change_id) = 'D'
), copies AS (
    SELECT 'activity_log' AS table_name, received_at::DATE AS row_date, user_id FROM activity_log
    UNION ALL
    SELECT 'device_logins', login_at::DATE, user_id FROM device_logins
)
SELECT table_name, row_date, count(*) AS n_before, count(closed.user_id) AS n_deleted, n_before - n_deleted AS n_after
FROM copies
LEFT JOIN closed ON closed.user_id = copies.user_id
GROUP BY table_name, row_date
