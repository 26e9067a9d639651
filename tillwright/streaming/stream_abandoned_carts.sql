WITH on_time AS (
    SELECT DISTINCT * FROM activity_log WHERE received_at BETWEEN ts AND ts + INTERVAL 10 MINUTES
)
SELECT event_id, user_id, product_id, ts, amount
FROM on_time cart
WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM on_time p
    WHERE p.event_type = 'purchase' AND p.user_id = cart.user_id AND p.product_id = cart.product_id
      AND p.ts BETWEEN cart.ts AND cart.ts + INTERVAL 30 MINUTES
)
