WITH bucketed AS (
    SELECT *, CASE
        WHEN billing_run IS NULL THEN -1
        WHEN billing_run < 1 OR billing_run >= 100 THEN 0
        ELSE (billing_run - 1) // 10 + 1
    END AS bucket
    FROM (SELECT *, false AS is_new FROM bike_trips UNION ALL SELECT *, true FROM trip_reloads)
)
SELECT * EXCLUDE (is_new, bucket)
FROM bucketed
WHERE is_new OR bucket NOT IN (SELECT bucket FROM bucketed WHERE is_new)
