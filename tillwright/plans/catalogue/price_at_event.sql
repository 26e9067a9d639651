SELECT event_id, a.product_id, ts, price_id, valid_from, price
FROM (SELECT DISTINCT event_id, product_id, ts FROM activity_log WHERE product_id IS NOT NULL) a
LEFT JOIN price_changes p ON p.product_id = a.product_id AND valid_from BETWEEN ts - INTERVAL 90 DAYS AND ts
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY valid_from DESC, price_id DESC) = 1
