SELECT * EXCLUDE (delivery)
FROM (SELECT *, 1 AS delivery FROM bike_trips UNION ALL SELECT *, 2 FROM trip_reloads)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY delivery DESC, loaded_at DESC) = 1
