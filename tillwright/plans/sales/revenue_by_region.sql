SELECT r_name, count(*) AS n_lines,
       sum(CASE WHEN abs(l_extendedprice) < 1e10 AND abs(l_discount) < 100
                THEN l_extendedprice::VARCHAR::DECIMAL(20, 2) * (1 - l_discount::VARCHAR::DECIMAL(6, 2))
           END)::DOUBLE AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE year(o_orderdate) = 1997
GROUP BY r_name
