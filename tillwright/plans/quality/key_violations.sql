SELECT 'repeated_event' AS rule, event_id AS key_id, NULL::TIMESTAMP AS key_time, count(*) AS n_rows
FROM activity_log GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'repeated_change', change_id, NULL, count(*) FROM account_changes GROUP BY change_id HAVING count(*) > 1
UNION ALL
SELECT 'repeated_price', product_id, valid_from, count(*)
FROM price_changes GROUP BY product_id, valid_from HAVING count(*) > 1
UNION ALL
SELECT 'unknown_product', product_id, NULL, count(*)
FROM activity_log ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL GROUP BY product_id
UNION ALL
SELECT 'unknown_category', category_id, NULL, count(*)
FROM products ANTI JOIN categories USING (category_id) WHERE category_id IS NOT NULL GROUP BY category_id
UNION ALL
SELECT 'unknown_parent', parent_id, NULL, count(*)
FROM categories WHERE parent_id NOT IN (SELECT category_id FROM categories) GROUP BY parent_id
UNION ALL
SELECT 'unknown_user', user_id, NULL, count(*)
FROM device_logins ANTI JOIN accounts USING (user_id) ANTI JOIN account_changes USING (user_id)
WHERE user_id IS NOT NULL GROUP BY user_id
