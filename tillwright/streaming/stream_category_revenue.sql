SELECT ts::DATE AS event_date, p.category_id, c.title AS category_title, count(*) AS n_purchases,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM (SELECT DISTINCT * FROM activity_log WHERE event_type = 'purchase' AND ts IS NOT NULL) a
LEFT JOIN products p ON p.product_id = a.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
GROUP BY ALL
