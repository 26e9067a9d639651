WITH described AS (
    SELECT r_name, n_name, year(o_orderdate)::INTEGER AS order_year, o_custkey,
           CASE WHEN abs(o_totalprice) < 1e10 THEN o_totalprice::VARCHAR::DECIMAL(18, 2) END AS price
    FROM orders
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
)
SELECT grouping(r_name, n_name, order_year)::INTEGER AS level, r_name, n_name, order_year,
       count(*) AS n_orders, count(DISTINCT o_custkey) AS n_customers, sum(price)::DOUBLE AS total_price
FROM described
GROUP BY ROLLUP (r_name, n_name, order_year)
HAVING count(*) > 0
