WITH cells(column_name, text, measure) AS (
    SELECT 'event_id', event_id::VARCHAR, event_id::DOUBLE FROM activity_log
    UNION ALL SELECT 'ts', ts::VARCHAR, epoch_us(ts) FROM activity_log
    UNION ALL SELECT 'received_at', received_at::VARCHAR, epoch_us(received_at) FROM activity_log
    UNION ALL SELECT 'user_id', user_id::VARCHAR, user_id FROM activity_log
    UNION ALL SELECT 'device_id', device_id::VARCHAR, device_id FROM activity_log
    UNION ALL SELECT 'event_type', event_type, length(event_type) FROM activity_log
    UNION ALL SELECT 'product_id', product_id::VARCHAR, product_id FROM activity_log
    UNION ALL SELECT 'amount', amount::VARCHAR, amount FROM activity_log
    UNION ALL SELECT 'load_ms', load_ms::VARCHAR, load_ms FROM activity_log
    UNION ALL SELECT 'url', url, length(url) FROM activity_log
    UNION ALL SELECT 'props', props, length(props) FROM activity_log
)
SELECT column_name, count(cells.column_name) AS n_rows, n_rows - count(text) AS n_nulls,
       count(DISTINCT text) AS n_distinct, min(measure) AS min_value, max(measure) AS max_value,
       quantile_disc(measure, 0.25) AS p25, quantile_disc(measure, 0.5) AS p50,
       quantile_disc(measure, 0.75) AS p75, quantile_disc(measure, 0.99) AS p99
FROM (SELECT column_name FROM (DESCRIBE activity_log))
LEFT JOIN cells USING (column_name)
GROUP BY column_name
