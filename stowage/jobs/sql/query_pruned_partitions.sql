SELECT start_station_id AS station_id,
    count(*) FILTER (start_date < TIMESTAMPTZ '2024-01-01 00:00:00+00') AS week_before,
    count(*) FILTER (start_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00') AS this_week
FROM bike_trips
WHERE start_date >= TIMESTAMPTZ '2023-12-25 00:00:00+00'
    AND start_date < TIMESTAMPTZ '2024-01-08 00:00:00+00'
GROUP BY start_station_id
