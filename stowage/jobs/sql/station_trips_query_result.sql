SELECT s.*, t.* FROM bike_stations s JOIN bike_trips t ON s.station_id = t.start_station_id
