WITH joined AS (
    SELECT 'left' AS join_type, *
    FROM bike_stations LEFT JOIN bike_trips ON station_id = start_station_id
    UNION ALL
    SELECT 'right', * FROM bike_stations RIGHT JOIN bike_trips ON station_id = start_station_id
    UNION ALL
    SELECT 'full', * FROM bike_stations FULL JOIN bike_trips ON station_id = start_station_id
)
SELECT join_type, station_id, start_station_id, station_name, count(trip_id) AS trips
FROM joined
GROUP BY ALL
