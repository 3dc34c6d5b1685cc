WITH documents AS (
    SELECT CASE WHEN json_valid(body) THEN body ELSE 'null' END AS document
    FROM json_files
    WHERE NOT regexp_full_match(body, '[ \t\r\n]*')
), listed AS (
    SELECT CASE json_type(document)
        WHEN 'ARRAY' THEN json_extract(document, '$[*]')
        ELSE [document::JSON]
    END AS elements
    FROM documents
), records AS (
    SELECT unnest(CASE
        WHEN len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0 THEN elements
        ELSE ['{}'::JSON]
    END) AS record
    FROM listed
)
SELECT
    CASE WHEN json_type(record, '$.col1') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(record ->> '$.col1' AS INTEGER)
    END AS col1,
    record ->> '$.col2' AS col2
FROM records
