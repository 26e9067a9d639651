SELECT o_orderkey, date_trunc('month', o_orderdate)::DATE AS order_month, c_mktsegment, n_name, r_name,
       count(l_orderkey) AS n_lines, count(DISTINCT l_partkey) AS n_parts,
       sum(CASE WHEN abs(l_extendedprice) < 1e10 AND abs(l_discount) < 100
                THEN l_extendedprice::VARCHAR::DECIMAL(20, 2) * (1 - l_discount::VARCHAR::DECIMAL(6, 2))
           END)::DOUBLE AS revenue,
       max(l_shipdate) AS last_ship
FROM orders
LEFT JOIN lineitem ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
