WITH on_time AS (
    SELECT DISTINCT * FROM activity_log WHERE received_at BETWEEN ts AND ts + INTERVAL 10 MINUTES
)
SELECT v.event_id AS view_id, p.event_id AS purchase_id, user_id, product_id, v.ts AS view_ts, p.ts AS purchase_ts,
       p.amount
FROM on_time v
JOIN on_time p USING (user_id, product_id)
WHERE v.event_type = 'view' AND p.event_type = 'purchase' AND p.ts BETWEEN v.ts AND v.ts + INTERVAL 30 MINUTES
