WITH parts AS (
    SELECT
        *,
        regexp_extract(
            wake_up_time,
            '^(\d\d?):(\d\d?):(\d\d?)(?:\.(\d{1,6}))?$',
            ['h', 'm', 's', 'f']
        ) AS wake,
        regexp_extract(
            member_since,
            '^(\d{4}-\d\d?-\d\d?)(?:[ T](\d\d?):(\d\d?):(\d\d?)(?:\.(\d{1,6}))?)?$',
            ['day', 'h', 'm', 's', 'f']
        ) AS since
    FROM persons
), clocks AS (
    SELECT *, [
        CASE WHEN ('0' || c.h)::INT < 24 AND ('0' || c.m)::INT < 60 AND ('0' || c.s)::INT < 60
            THEN ((('0' || c.h)::BIGINT * 60 + ('0' || c.m)::INT) * 60 + ('0' || c.s)::INT)
                * 1000000 + rpad(c.f, 6, '0')::INT
        END
        FOR c IN [wake, {'h': since.h, 'm': since.m, 's': since.s, 'f': since.f}]
    ] AS micros
    FROM parts
), parsed AS (
    SELECT
        *,
        CASE WHEN wake.h <> '' THEN micros[1] END AS wake_micros,
        CASE WHEN since.day NOT LIKE '0000%'
            THEN try_cast(since.day AS DATE) + to_microseconds(micros[2])
        END AS since_time
    FROM clocks
)
SELECT
    person_id,
    num::DECIMAL(10, 2) AS num,
    bignum::DECIMAL(20, 15) AS bignum,
    wake_micros AS wake_up_time,
    since_time AS member_since
FROM parsed
WHERE (parsed.wake_up_time IS NULL OR wake_micros IS NOT NULL)
    AND (parsed.member_since IS NULL OR since_time IS NOT NULL)
