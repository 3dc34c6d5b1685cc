WITH places AS (
    SELECT
        station_id,
        radians(try_cast(regexp_extract(station_geom, '^POINT\((\S+) (\S+)\)$', 1) AS DOUBLE)) AS x,
        radians(try_cast(regexp_extract(station_geom, '^POINT\((\S+) (\S+)\)$', 2) AS DOUBLE)) AS y
    FROM bike_stations
), routes AS (
    SELECT
        start_station_id,
        end_station_id,
        count(*) AS trips,
        avg(duration_sec) AS mean_sec,
        2 * 6371008.8 * asin(sqrt(
            sin((b.y - a.y) / 2) ^ 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ^ 2
        )) AS meters
    FROM bike_trips
    JOIN places a ON a.station_id = start_station_id
    JOIN places b ON b.station_id = end_station_id
    WHERE duration_sec > 0
    GROUP BY ALL
)
SELECT
    *,
    regr_intercept(mean_sec, meters) OVER () + regr_slope(mean_sec, meters) OVER () * meters
        AS predicted_sec
FROM routes
WHERE meters IS NOT NULL
