SELECT
    int_req,
    CASE WHEN json_type(doc, '$.key') = 'VARCHAR' THEN doc ->> '$.key' END AS key_text,
    CASE WHEN json_type(doc, '$.value') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.value' AS BIGINT)
    END AS value_int,
    CASE WHEN json_type(doc, '$.geo.zone') = 'VARCHAR' THEN doc ->> '$.geo.zone' END AS zone,
    CASE WHEN json_type(doc, '$.tags') = 'ARRAY'
        THEN json_array_length(doc, '$.tags')::INTEGER
    END AS tag_count
FROM (SELECT int_req, CASE WHEN json_valid(json_f) THEN json_f END AS doc FROM all_types)
