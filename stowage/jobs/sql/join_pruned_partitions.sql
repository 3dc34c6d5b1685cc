SELECT
    station_id,
    installation_date,
    count(*) AS day_trips,
    count(*) FILTER (start_station_id = station_id) AS own_trips
FROM bike_stations
JOIN bike_trips ON timezone('UTC', start_date)::DATE = installation_date
GROUP BY station_id, installation_date
