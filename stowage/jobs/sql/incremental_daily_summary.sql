WITH current_trips AS (
    SELECT t.*, false AS restated
    FROM bike_trips t
    ANTI JOIN trip_reloads r
        ON timezone('UTC', t.start_date)::DATE = timezone('UTC', r.start_date)::DATE
    UNION ALL
    SELECT *, true FROM trip_reloads
)
SELECT
    timezone('UTC', start_date)::DATE AS start_day,
    start_station_id,
    count(*) AS trips,
    sum(duration_sec)::BIGINT AS total_seconds,
    restated
FROM current_trips
WHERE start_date IS NOT NULL
GROUP BY ALL
