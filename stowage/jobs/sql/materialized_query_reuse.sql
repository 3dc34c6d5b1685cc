WITH counted AS (
    SELECT start_station_id, end_station_id, count(*) AS n
    FROM bike_trips
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    'out' AS direction,
    start_station_id AS station_id,
    count(*) AS routes,
    sum(n)::BIGINT AS trips,
    max(n) AS busiest_route
FROM counted
GROUP BY start_station_id
UNION ALL
SELECT 'in', end_station_id, count(*), sum(n)::BIGINT, max(n) FROM counted GROUP BY end_station_id
