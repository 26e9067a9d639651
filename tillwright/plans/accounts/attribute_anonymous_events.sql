SELECT event_id, a.device_id, l.user_id AS matched_user_id, login_at
FROM (SELECT * FROM activity_log WHERE user_id IS NULL) a
LEFT JOIN (SELECT * FROM device_logins WHERE user_id IS NOT NULL) l
    ON l.device_id = a.device_id AND login_at BETWEEN ts - INTERVAL 7 DAYS AND ts + INTERVAL 7 DAYS
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY abs(epoch_us(login_at) - epoch_us(ts)), login_at, l.user_id
) = 1
