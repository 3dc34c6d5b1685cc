WITH dated AS (
    SELECT
        *,
        year(timezone('UTC', start_date))::INTEGER AS start_year,
        month(timezone('UTC', start_date))::INTEGER AS start_month
    FROM bike_trips
)
SELECT
    (3 - grouping(start_year) - grouping(start_month) - grouping(subscriber_type))::INTEGER AS depth,
    start_year,
    start_month,
    subscriber_type,
    count(*) AS trips,
    sum(duration_sec)::BIGINT AS total_sec,
    count(DISTINCT bike_number) AS bikes
FROM dated
GROUP BY ROLLUP (start_year, start_month, subscriber_type)
