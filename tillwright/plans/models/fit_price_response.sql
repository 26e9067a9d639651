WITH days AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-24', INTERVAL 1 DAY)) AS day
), priced AS (
    SELECT product_id, category_id, day, price
    FROM products JOIN price_changes USING (product_id) JOIN days ON valid_from <= day
    QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY valid_from DESC, price_id DESC) = 1
), sales AS (
    SELECT DISTINCT event_id, product_id, date_trunc('day', ts) AS day, greatest(quantity, 1) AS quantity
    FROM activity_log LEFT JOIN purchase_quantities USING (event_id)
    WHERE event_type = 'purchase' AND (amount < 0) IS NOT TRUE
), observations AS (
    SELECT product_id, category_id, day, price, coalesce(sum(quantity), 0)::DOUBLE AS units
    FROM priced LEFT JOIN sales USING (product_id, day)
    WHERE price > 0
    GROUP BY ALL
), centred AS (
    SELECT *, ln(price) - avg(ln(price)) OVER product AS x, units - avg(units) OVER product AS y,
           price <> min(price) OVER product AS varies
    FROM observations
    WINDOW product AS (PARTITION BY product_id)
), fitted AS (
    SELECT category_id, count(DISTINCT product_id) AS n_products, count(*) AS n_observations, avg(units) AS mean_units,
           CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS exact
    FROM centred
    GROUP BY category_id
)
SELECT * EXCLUDE (exact), round(exact, 6) AS slope, round(exact / nullif(mean_units, 0), 6) AS elasticity FROM fitted
