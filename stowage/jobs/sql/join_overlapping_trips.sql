WITH rides AS (
    SELECT bike_number, trip_id, epoch_us(start_date) AS starts, epoch_us(end_date) AS ends
    FROM bike_trips
    WHERE end_date > start_date
)
SELECT
    a.bike_number,
    a.trip_id AS low_trip_id,
    b.trip_id AS high_trip_id,
    max(least(a.ends, b.ends) - greatest(a.starts, b.starts)) // 1000000 AS overlap_sec
FROM rides a
JOIN rides b
    ON a.bike_number = b.bike_number
    AND a.trip_id < b.trip_id
    AND a.starts < b.ends
    AND b.starts < a.ends
GROUP BY ALL
