SELECT t.*
FROM bike_trips t
ANTI JOIN trip_reloads r
    ON date_trunc('hour', timezone('UTC', t.start_date))
     = date_trunc('hour', timezone('UTC', r.start_date))
UNION ALL
SELECT * FROM trip_reloads
