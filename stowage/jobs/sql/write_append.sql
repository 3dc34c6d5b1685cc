SELECT * FROM bike_trips UNION ALL SELECT * FROM trip_reloads
