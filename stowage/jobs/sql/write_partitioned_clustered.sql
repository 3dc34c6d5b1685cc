SELECT *
FROM bike_trips
WHERE start_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND start_date < TIMESTAMPTZ '2024-01-08 00:00:00+00'
