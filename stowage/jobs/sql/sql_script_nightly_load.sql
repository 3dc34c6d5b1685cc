WITH rides AS (
    SELECT *, true AS was_there FROM bike_trips
    UNION ALL BY NAME
    SELECT *, false AS was_there FROM trip_reloads ANTI JOIN bike_trips USING (trip_id)
)
SELECT
    landmark,
    timezone('UTC', start_date)::DATE AS start_day,
    count(*) AS trips,
    sum(duration_sec)::BIGINT AS total_seconds,
    count(*) FILTER (was_there) AS trips_before
FROM rides LEFT JOIN bike_stations ON station_id = start_station_id
GROUP BY ALL
