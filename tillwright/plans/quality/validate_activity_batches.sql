WITH flagged AS (
    SELECT event_id, received_at::DATE AS batch_date, ts IS NULL OR event_type IS NULL AS incomplete,
           ts > received_at AS future, a.product_id IS NOT NULL AND p.product_id IS NULL AS unknown_product
    FROM activity_log a
    LEFT JOIN products p ON p.product_id = a.product_id
)
SELECT batch_date, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
       count(DISTINCT event_id) FILTER (incomplete) AS n_incomplete,
       count(DISTINCT event_id) FILTER (future) AS n_future,
       count(DISTINCT event_id) FILTER (unknown_product) AS n_unknown_product,
       count(DISTINCT event_id) FILTER (incomplete OR future OR unknown_product) AS n_bad,
       20 * n_bad <= n_events AS passed
FROM flagged
GROUP BY batch_date
