WITH maps AS (
    SELECT int_req, [
        {'key': name, 'value': [e.value FOR e IN map_field IF e.key = name][-1]}
        FOR name IN list_sort(list_distinct([e.key FOR e IN map_field]))
    ] AS entries
    FROM all_types
)
SELECT
    int_req,
    entries,
    len(entries)::INTEGER AS key_count,
    [e.value FOR e IN entries IF e.key = 'b'][1] AS b_value
FROM maps
