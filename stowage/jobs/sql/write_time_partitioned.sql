SELECT
    partition_type,
    coalesce(left(strftime(timezone('UTC', start_date), '%Y%m%d%H'), digits), '__NULL__')
        AS partition_id,
    count(*) AS row_count,
    min(start_date) AS first_start,
    max(start_date) AS last_start
FROM (
    SELECT
        start_date,
        unnest(['HOUR', 'DAY', 'MONTH', 'YEAR']) AS partition_type,
        unnest([10, 8, 6, 4]) AS digits
    FROM bike_trips
)
GROUP BY ALL
