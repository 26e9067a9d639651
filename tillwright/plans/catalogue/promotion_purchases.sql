WITH matched AS (
    SELECT promo_id, p.product_id, event_id, user_id, amount,
           count(event_id) OVER (PARTITION BY event_id) AS n_promotions
    FROM promotions p
    LEFT JOIN (SELECT DISTINCT * FROM activity_log WHERE event_type = 'purchase') a
        ON a.product_id = p.product_id AND ts >= starts_at AND ts < coalesce(ends_at, 'infinity')
)
SELECT promo_id, product_id, count(event_id) AS n_purchases, count(DISTINCT user_id) AS n_buyers,
       count(*) FILTER (n_promotions > 1) AS n_shared, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM matched
GROUP BY promo_id, product_id
