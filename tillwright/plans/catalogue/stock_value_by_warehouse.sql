WITH priced AS (
    SELECT *, (SELECT price FROM price_changes p
               WHERE p.product_id = s.product_id AND valid_from <= snapshot_date::TIMESTAMP
               ORDER BY valid_from DESC, price_id DESC LIMIT 1) AS price
    FROM stock_snapshots s
)
SELECT snapshot_date, warehouse, count(*) AS n_pallets, count(*) - count(price) AS n_unpriced,
       coalesce(sum(on_hand), 0)::BIGINT AS units,
       coalesce(sum(on_hand * price::DECIMAL(28, 2)), 0)::DOUBLE AS stock_value,
       coalesce(sum(on_hand::BIGINT * parcel.weight_g), 0) / 1000 AS weight_kg
FROM priced
LEFT JOIN products USING (product_id)
GROUP BY snapshot_date, warehouse
