SELECT tag, count(DISTINCT product_id) AS n_products,
       count(*) FILTER (event_type = 'view') AS n_views,
       count(*) FILTER (event_type = 'click') AS n_clicks,
       count(*) FILTER (event_type = 'cart') AS n_carts,
       count(*) FILTER (event_type = 'purchase') AS n_purchases,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DOUBLE AS revenue
FROM (SELECT DISTINCT product_id, lower(trim(unnest(tags), ' ')) AS tag FROM products)
LEFT JOIN (SELECT DISTINCT * FROM activity_log) USING (product_id)
WHERE tag <> ''
GROUP BY tag
