SELECT t.*
FROM bike_trips t
ANTI JOIN trip_reloads r
    ON timezone('UTC', t.start_date)::DATE = timezone('UTC', r.start_date)::DATE
UNION ALL
SELECT * FROM trip_reloads
