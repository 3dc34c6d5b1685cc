WITH befriended AS (
    SELECT person_id, unnest(friends) AS friend FROM persons
), linked AS (
    SELECT person_id, friend.age AS age, unnest(friend.links) AS link FROM befriended
)
SELECT
    link.uri AS uri,
    count(*) AS mentions,
    count(DISTINCT person_id) AS person_count,
    min(age) AS youngest,
    max(age) AS oldest
FROM linked
WHERE link.uri IS NOT NULL
GROUP BY ALL
