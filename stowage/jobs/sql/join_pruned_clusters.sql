SELECT station_id, installation_date, count(*) AS trips, min(start_date) AS first_start
FROM bike_stations JOIN bike_trips ON start_station_id = station_id
WHERE installation_date >= DATE '2023-12-01'
GROUP BY station_id, installation_date
