WITH replies AS (
    SELECT *, CASE WHEN json_valid(service_reply) THEN service_reply END AS reply
    FROM images
    WHERE license = 'https://licenses.example/by/2.0/'
), confident AS (
    SELECT *, [
        guess ->> '$.description'
        FOR guess IN json_extract(reply, '$.label_annotations[*]')
        IF json_type(guess, '$.description') = 'VARCHAR'
            AND json_type(guess, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND try_cast(guess ->> '$.score' AS DOUBLE) > 0.9
    ] AS found
    FROM replies
)
SELECT
    image_id,
    original_url,
    title,
    CASE WHEN len(found) > 0 THEN found ELSE ['No labels detected'] END AS labels,
    coalesce(len([name FOR name IN found IF contains(name, 'Bird')]) > 0, false) AS has_bird
FROM confident
