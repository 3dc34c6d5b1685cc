WITH dated AS (
    SELECT start_station_id AS station_id, timezone('UTC', start_date)::DATE AS start_day, trip_id
    FROM bike_trips
    WHERE start_date IS NOT NULL
), grid AS (
    SELECT station_id, unnest((SELECT list(DISTINCT start_day) FROM dated)) AS start_day
    FROM bike_stations
)
SELECT station_id, start_day, count(trip_id) AS trips
FROM grid LEFT JOIN dated USING (station_id, start_day)
GROUP BY ALL
