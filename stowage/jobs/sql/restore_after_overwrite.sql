WITH sizes AS (
    SELECT (SELECT count(*) FROM county_cases) AS cases,
        (SELECT count(*) FROM county_revisions) AS revisions
)
SELECT 1::BIGINT AS version, 'write' AS operation, 'error' AS save_mode, 'first' AS delivery,
    cases AS written_rows, cases AS table_rows
FROM sizes
UNION ALL SELECT 2, 'write', 'overwrite', 'revised', revisions, revisions FROM sizes
UNION ALL SELECT 3, 'restore', NULL, NULL, 0, cases FROM sizes
UNION ALL SELECT 4, 'write', 'append', 'revised', revisions, cases + revisions FROM sizes
