SELECT
    start_station_id,
    count(*) AS trips,
    count(duration_sec) AS timed_trips,
    count(DISTINCT bike_number) AS bikes,
    sum(duration_sec)::BIGINT AS total_sec,
    avg(duration_sec) AS mean_sec,
    min(duration_sec) AS min_sec,
    max(duration_sec) AS max_sec,
    sum(DISTINCT duration_sec)::BIGINT AS distinct_total_sec,
    avg(DISTINCT duration_sec) AS distinct_mean_sec
FROM bike_trips
GROUP BY start_station_id
HAVING count(*) >= 5
