WITH offers AS (
    SELECT * FROM promotions WHERE percent_off BETWEEN 1 AND 100
), instants AS (
    SELECT product_id, starts_at AS valid_from FROM offers
    UNION
    SELECT product_id, ends_at FROM offers WHERE ends_at IS NOT NULL
), turns AS (
    SELECT i.product_id, max(o.percent_off) AS best, valid_from
    FROM instants i
    LEFT JOIN offers o
        ON o.product_id = i.product_id AND starts_at <= valid_from AND valid_from < coalesce(ends_at, 'infinity')
    GROUP BY i.product_id, valid_from
    QUALIFY best IS DISTINCT FROM lag(best) OVER (PARTITION BY i.product_id ORDER BY valid_from)
)
SELECT product_id, best AS percent_off, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
FROM turns
QUALIFY best IS NOT NULL
