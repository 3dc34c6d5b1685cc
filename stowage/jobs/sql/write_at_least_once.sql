-- Holds as long as no task of the write is retried.
SELECT
    person_id,
    sum(copies)::BIGINT AS source_rows,
    count(*) AS distinct_rows,
    sum(copies)::BIGINT AS stored_rows
FROM (SELECT *, count(*) AS copies FROM persons GROUP BY ALL)
GROUP BY person_id
