WITH records AS (
    SELECT line_id, exported_at, list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field:
                   nullif(trim(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, ' '), '')
           ) AS f
    FROM order_exports
    WHERE regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){6}')
)
SELECT f[1]::BIGINT AS order_id, f[2]::BIGINT AS user_id, f[3]::DATE AS order_date, lower(f[4]) AS status,
       f[5]::DECIMAL(12, 2) AS total, f[6] AS note, count(*) OVER (PARTITION BY f[1]::BIGINT) AS n_versions
FROM records
WHERE regexp_full_match(f[1], '[0-9]{1,18}')
  AND (f[2] IS NULL OR regexp_full_match(f[2], '[0-9]{1,18}'))
  AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(f[3] AS DATE) >= DATE '0001-01-01'
  AND lower(f[4]) IN ('open', 'paid', 'shipped', 'cancelled')
  AND regexp_full_match(f[5], '[0-9]{1,10}(\.[0-9]{1,2})?')
QUALIFY row_number() OVER (PARTITION BY f[1]::BIGINT ORDER BY exported_at DESC, line_id DESC) = 1
