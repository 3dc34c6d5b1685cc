SELECT
    timezone('UTC', start_date)::DATE AS start_day,
    count(*) AS row_count,
    sum(duration_sec)::BIGINT AS total_seconds
FROM bike_trips
WHERE start_day IS NULL OR start_day + 30 > DATE '2024-02-01'
GROUP BY ALL
