SELECT test.key AS predicate, int_req
FROM (
    SELECT int_req, unnest(map_entries(MAP {
        'equal': str = nested_struct.str,
        'null_safe': str IS NOT DISTINCT FROM nested_struct.str,
        'instant': ts = TIMESTAMPTZ '2023-01-09 10:00:00+00',
        'local_time': dt < TIMESTAMP '2023-10-25 10:00:00',
        'date_in': cal_date IN (DATE '2023-12-31', DATE '2024-02-29'),
        'not_in': int_null NOT IN (0, 127),
        'null_struct': nested_struct IS NULL,
        'literal': contains(str, '%_'),
        'quote': starts_with(str, 'o'''),
        'pattern': substring(str, 2, 2) = 'al'
    })) AS test
    FROM all_types
)
WHERE test.value
