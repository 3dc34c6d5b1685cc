SELECT tag, count(*) AS c
FROM (
    SELECT unnest(string_split(tags, '|')) AS tag
    FROM questions
    WHERE creation_date >= TIMESTAMPTZ '2014-01-01 00:00:00+00'
)
GROUP BY tag
ORDER BY c DESC, tag
LIMIT 10
