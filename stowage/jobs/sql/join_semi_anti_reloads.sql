SELECT 'known' AS finding, r.trip_id, r.start_station_id, r.loaded_at
FROM trip_reloads r SEMI JOIN bike_trips USING (trip_id)
UNION ALL
SELECT 'new', r.trip_id, r.start_station_id, r.loaded_at
FROM trip_reloads r ANTI JOIN bike_trips USING (trip_id)
UNION ALL
SELECT 'no_station', trip_id, start_station_id, loaded_at
FROM trip_reloads ANTI JOIN bike_stations ON station_id = start_station_id
