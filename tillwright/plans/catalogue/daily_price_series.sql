WITH counting AS (
    SELECT * FROM price_changes QUALIFY price_id = max(price_id) OVER (PARTITION BY product_id, valid_from)
), periods AS (
    SELECT *, lead(valid_from, 1, TIMESTAMP '9999-01-01') OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
    FROM counting
), pieces AS (
    SELECT *, epoch_us(least(valid_to, day_start + INTERVAL 1 DAY)) - epoch_us(greatest(valid_from, day_start)) AS held
    FROM periods
    JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-24', INTERVAL 1 DAY) calendar(day_start)
        ON valid_from < day_start + INTERVAL 1 DAY AND valid_to > day_start
)
SELECT product_id, day_start::DATE AS price_date, last(price ORDER BY valid_from) AS close_price,
       sum(price::DOUBLE * held) / sum(held) FILTER (price IS NOT NULL) AS avg_price,
       count(*) FILTER (valid_from >= day_start) AS n_changes
FROM pieces
GROUP BY product_id, day_start
