WITH station_trips AS (
    SELECT landmark FROM bike_trips JOIN bike_stations ON station_id = start_station_id
)
SELECT
    'corpus_words' AS input_table,
    'word_totals' AS output_table,
    count(DISTINCT word) AS output_rows
FROM corpus_words
UNION ALL SELECT 'bike_trips', 'station_trips', count(*) FROM station_trips
UNION ALL SELECT 'bike_stations', 'station_trips', count(*) FROM station_trips
UNION ALL
SELECT 'station_trips', 'landmark_totals', count(*)
FROM (SELECT DISTINCT landmark FROM station_trips)
