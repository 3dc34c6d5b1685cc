WITH loaded AS (
    SELECT *, strftime(timezone('UTC', loaded_at), '%Y%m%d') AS partition_id FROM bike_trips
)
SELECT partition_id, count(*) AS row_count
FROM (
    SELECT * FROM loaded WHERE partition_id <> '20240105'
    UNION ALL
    SELECT DISTINCT * FROM loaded WHERE partition_id = '20240105'
)
GROUP BY partition_id
