WITH still_open AS (
    SELECT * FROM orders WHERE year(o_orderdate) >= 2000 AND o_orderstatus IN ('O', 'P')
)
SELECT o.* FROM orders o ANTI JOIN still_open s ON year(o.o_orderdate) = year(s.o_orderdate)
UNION ALL
SELECT * FROM still_open
