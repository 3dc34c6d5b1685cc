SELECT
    ['both', 'flag', 'status', 'none'][grouping(l_returnflag, l_linestatus) + 1] AS grouped_by,
    l_returnflag,
    l_linestatus,
    count(*) AS line_count,
    sum(l_quantity) FILTER (isfinite(l_quantity)) AS quantity,
    sum(net) FILTER (isfinite(net)) AS revenue
FROM (SELECT *, l_extendedprice * (1 - l_discount) AS net FROM lineitem)
GROUP BY CUBE (l_returnflag, l_linestatus)
