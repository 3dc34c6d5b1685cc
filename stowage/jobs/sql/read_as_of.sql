WITH states AS (
    SELECT 1 AS commit_no, * FROM bike_trips WHERE loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
    UNION ALL
    SELECT 2, * FROM bike_trips
    UNION ALL
    SELECT 3, t.*
    FROM bike_trips t
    ANTI JOIN trip_reloads r
        ON timezone('UTC', t.start_date)::DATE = timezone('UTC', r.start_date)::DATE
    UNION ALL
    SELECT unnest([3, 4]), * FROM trip_reloads
)
SELECT
    commit_no,
    timezone('UTC', start_date)::DATE AS start_day,
    count(*) AS row_count,
    sum(duration_sec)::BIGINT AS total_seconds
FROM states
GROUP BY ALL
