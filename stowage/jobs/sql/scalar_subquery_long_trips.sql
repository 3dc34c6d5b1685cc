SELECT
    trip_id,
    duration_sec,
    duration_sec - (SELECT avg(duration_sec) FROM bike_trips) AS excess_sec
FROM bike_trips
WHERE duration_sec::HUGEINT * (SELECT count(duration_sec) FROM bike_trips)
    > 10 * (SELECT sum(duration_sec) FROM bike_trips)
