WITH a AS (SELECT start_station_id, end_station_id FROM bike_trips),
     b AS (SELECT start_station_id, end_station_id FROM trip_reloads)
SELECT 'union_all' AS operation, *, count(*) AS copies FROM (FROM a UNION ALL FROM b) GROUP BY ALL
UNION ALL SELECT 'union', *, 1 FROM (FROM a UNION FROM b)
UNION ALL SELECT 'intersect', *, 1 FROM (FROM a INTERSECT FROM b)
UNION ALL SELECT 'except', *, 1 FROM (FROM a EXCEPT FROM b)
