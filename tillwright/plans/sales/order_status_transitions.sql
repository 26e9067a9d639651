WITH records AS (
    SELECT line_id, exported_at, list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field:
                   nullif(trim(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, ' '), '')
           ) AS f
    FROM order_exports
    WHERE regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){6}')
), entered AS (
    SELECT f[1]::BIGINT AS order_id, lower(f[4]) AS status, exported_at, line_id
    FROM records
    WHERE regexp_full_match(f[1], '[0-9]{1,18}')
      AND (f[2] IS NULL OR regexp_full_match(f[2], '[0-9]{1,18}'))
      AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(f[3] AS DATE) >= DATE '0001-01-01'
      AND lower(f[4]) IN ('open', 'paid', 'shipped', 'cancelled')
      AND regexp_full_match(f[5], '[0-9]{1,10}(\.[0-9]{1,2})?')
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY exported_at, line_id)
), moves AS (
    SELECT lag(status) OVER in_order AS from_status, status AS to_status,
           (epoch_us(exported_at) - epoch_us(lag(exported_at) OVER in_order)) / 3.6e9 AS hours
    FROM entered
    WINDOW in_order AS (PARTITION BY order_id ORDER BY exported_at, line_id)
)
SELECT from_status, to_status, count(*) AS n_moves, avg(hours) AS avg_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
