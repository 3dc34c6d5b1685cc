SELECT
    row_number() OVER (ORDER BY duration_sec DESC NULLS LAST, start_date NULLS FIRST, trip_id)
        AS row_no,
    duration_sec,
    start_date,
    trip_id
FROM bike_trips
