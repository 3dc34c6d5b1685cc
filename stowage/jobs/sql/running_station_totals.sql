SELECT
    trip_id,
    loaded_at,
    start_station_id,
    (sum(duration_sec) OVER (station ROWS UNBOUNDED PRECEDING))::BIGINT AS running_sec,
    avg(duration_sec) OVER (station ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS previous_mean,
    max(duration_sec) OVER (station ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS nearby_max,
    count(*) OVER (station ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_rows
FROM (SELECT DISTINCT * FROM bike_trips)
WHERE start_station_id IS NOT NULL AND start_date IS NOT NULL
WINDOW station AS (PARTITION BY start_station_id ORDER BY start_date, trip_id, loaded_at)
