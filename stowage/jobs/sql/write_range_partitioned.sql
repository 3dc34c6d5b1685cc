SELECT
    CASE
        WHEN billing_run IS NULL THEN -1
        WHEN billing_run < 1 OR billing_run >= 100 THEN 0
        ELSE (billing_run - 1) // 10 + 1
    END AS bucket,
    count(*) AS row_count,
    min(billing_run) AS least_run,
    max(billing_run) AS greatest_run
FROM bike_trips
GROUP BY ALL
