WITH counts AS (
    SELECT count(*) AS total, count(person_name) AS named, total = named AS complete FROM persons
)
SELECT
    'clean' AS attempt,
    true AS accepted,
    true AS name_required,
    named AS row_count,
    0::BIGINT AS null_names
FROM counts
UNION ALL
SELECT 'strict', complete, true, named + if(complete, total, 0), 0 FROM counts
UNION ALL
SELECT 'relaxed', true, false, named + if(complete, total, 0) + total, total - named FROM counts
