WITH revenues AS (
    SELECT c_nationkey, c_custkey, c_name, sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    WHERE l_returnflag IN ('A', 'N')
        AND isfinite(l_extendedprice)
        AND isfinite(l_discount)
        AND year(o_orderdate) IN (1996, 1997)
    GROUP BY ALL
)
SELECT
    n_name,
    c_custkey,
    c_name,
    revenue,
    row_number() OVER (PARTITION BY n_nationkey ORDER BY round(revenue, 2) DESC, c_custkey)::INTEGER
        AS place
FROM revenues
JOIN nation ON c_nationkey = n_nationkey
QUALIFY place <= 3
