WITH monthly AS (
    SELECT n_name, date_trunc('month', o_orderdate)::DATE AS month_start,
           sum(o_totalprice::VARCHAR::DECIMAL(18, 2)) AS total
    FROM orders
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    WHERE o_orderdate IS NOT NULL AND abs(o_totalprice) < 1e10
    GROUP BY ALL
), calendar AS (
    SELECT n_name, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly
    GROUP BY n_name
), earlier AS (
    SELECT c.n_name, c.month_start, date_diff('month', m.month_start, c.month_start) AS age, m.total
    FROM calendar c
    JOIN monthly m ON m.n_name IS NOT DISTINCT FROM c.n_name AND m.month_start <= c.month_start
)
SELECT n_name, month_start,
       coalesce(sum(total) FILTER (age = 0), 0)::DOUBLE AS revenue,
       coalesce(sum(total) FILTER (age < 3), 0)::DOUBLE AS revenue_3m,
       coalesce(sum(total) FILTER (age < month(month_start)), 0)::DOUBLE AS revenue_ytd,
       revenue / nullif(sum(total) FILTER (age = 12), 0)::DOUBLE AS yoy_ratio
FROM earlier
GROUP BY n_name, month_start
