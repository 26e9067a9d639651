WITH stock AS (
    SELECT snapshot_date, product_id, sum(on_hand) AS units FROM stock_snapshots GROUP BY ALL
), logged AS (
    SELECT min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day FROM activity_log
), periods AS (
    SELECT DISTINCT snapshot_date, greatest(snapshot_date - 14, first_day) AS since, least(snapshot_date, last_day + 1) AS until
    FROM stock_snapshots, logged
), sales AS (
    SELECT DISTINCT event_id, product_id, ts, greatest(quantity, 1) AS quantity
    FROM activity_log LEFT JOIN purchase_quantities USING (event_id)
    WHERE event_type = 'purchase' AND (amount < 0) IS NOT TRUE AND product_id IS NOT NULL
), sold AS (
    SELECT snapshot_date, product_id, until - since AS n_days, sum(quantity) AS n_sold
    FROM periods JOIN sales ON ts >= since AND ts < until
    GROUP BY ALL
)
SELECT snapshot_date, product_id, coalesce(units, 0)::BIGINT AS units, coalesce(n_sold, 0)::BIGINT AS n_sold,
       greatest(stock.units, 0) / (sold.n_sold / n_days) AS cover_days
FROM stock FULL JOIN sold USING (snapshot_date, product_id)
