SELECT * FROM bike_trips
UNION ALL BY NAME
SELECT loaded_at, trip_id, start_date, duration_sec FROM trip_reloads
