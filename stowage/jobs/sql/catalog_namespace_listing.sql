SELECT
    'rides' AS namespace_name,
    'stations' AS table_name,
    count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE bike_stations))::INTEGER AS column_count
FROM bike_stations
UNION ALL
SELECT 'rides', 'trips', count(*), (SELECT count(*) FROM (DESCRIBE bike_trips))::INTEGER
FROM bike_trips
UNION ALL
SELECT 'texts', 'words', count(*), (SELECT count(*) FROM (DESCRIBE corpus_words))::INTEGER
FROM corpus_words
