WITH spending AS (
    SELECT n_name, year(o_orderdate)::INTEGER AS order_year, c_custkey, c_name, count(*) AS n_orders,
           sum(o_totalprice::VARCHAR::DECIMAL(18, 2)) AS total
    FROM orders
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    WHERE o_orderdate IS NOT NULL AND abs(o_totalprice) < 1e10
    GROUP BY ALL
)
SELECT n_name, order_year,
       row_number() OVER (PARTITION BY n_name, order_year ORDER BY total DESC, c_custkey)::INTEGER AS rank,
       c_custkey, c_name, n_orders, total::DOUBLE AS spend
FROM spending
QUALIFY rank <= 5
