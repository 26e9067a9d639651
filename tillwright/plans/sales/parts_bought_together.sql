WITH items AS (
    SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_partkey IS NOT NULL
), support AS (
    SELECT l_partkey, count(*) AS n FROM items GROUP BY l_partkey
), best AS (
    SELECT a.l_partkey AS part_key, b.l_partkey AS partner_key, count(*) AS n_orders,
           row_number() OVER (PARTITION BY a.l_partkey ORDER BY count(*) DESC, b.l_partkey)::INTEGER AS rank
    FROM items a
    JOIN items b ON a.l_orderkey = b.l_orderkey AND a.l_partkey <> b.l_partkey
    GROUP BY a.l_partkey, b.l_partkey
    QUALIFY rank <= 3
)
SELECT part_key, rank, partner_key, n_orders, n_orders / own.n AS confidence,
       confidence / (other.n / (SELECT count(DISTINCT l_orderkey) FROM items)) AS lift
FROM best
JOIN support own ON own.l_partkey = part_key
JOIN support other ON other.l_partkey = partner_key
