SELECT
    'DAY' AS partition_type,
    trip_id,
    start_date,
    TIMESTAMPTZ '2024-01-05 00:00:00+00' AS partition_time,
    DATE '2024-01-05' AS partition_date
FROM bike_trips
WHERE timezone('UTC', loaded_at)::DATE = DATE '2024-01-05'
UNION ALL
SELECT 'HOUR', trip_id, start_date, TIMESTAMPTZ '2024-01-05 18:00:00+00', NULL
FROM bike_trips
WHERE date_trunc('hour', timezone('UTC', loaded_at)) = TIMESTAMP '2024-01-05 18:00:00'
