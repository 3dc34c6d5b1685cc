WITH runs(run_date, since, until) AS (
    VALUES (DATE '2024-01-01', TIMESTAMPTZ '-infinity', TIMESTAMPTZ '2024-01-01 00:00:00Z'),
           (DATE '2024-01-20', TIMESTAMPTZ '2024-01-01 00:00:00Z', TIMESTAMPTZ '2024-01-20 00:00:00Z'),
           (DATE '2024-02-10', TIMESTAMPTZ '2024-01-20 00:00:00Z', TIMESTAMPTZ 'infinity')
), seen AS (
    SELECT runs.*, loaded_at, timezone('UTC', start_date)::DATE AS start_day,
           start_day IS NULL OR start_day + 30 > run_date AS unexpired
    FROM runs LEFT JOIN bike_trips ON loaded_at < until
)
SELECT
    run_date,
    count(loaded_at) FILTER (unexpired AND loaded_at < since) AS rows_before,
    count(loaded_at) FILTER (loaded_at >= since) AS offered_rows,
    count(loaded_at) FILTER (unexpired) AS rows_after,
    min(start_day) FILTER (unexpired) AS oldest_day,
    rows_after AS stored_rows
FROM seen
GROUP BY run_date
