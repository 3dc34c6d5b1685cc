WITH shaped AS (
    SELECT
        person_id,
        trim(raw_value, ' ') AS text,
        CASE WHEN regexp_full_match(text, '[+-]?\d+(\.\d+)?') THEN text END AS number,
        CASE
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                AND text NOT LIKE '0000%'
            THEN try_cast(text AS TIMESTAMP)
        END AS moment
    FROM persons
)
SELECT
    person_id,
    CASE WHEN NOT contains(number, '.') THEN try_cast(number AS BIGINT) END AS as_integer,
    try_cast(number AS DOUBLE) AS as_double,
    try_cast(number AS DECIMAL(18, 2)) AS as_decimal,
    CASE lower(text) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_boolean,
    CASE WHEN length(text) = 10 THEN moment::DATE END AS as_date,
    timezone('UTC', moment) AS as_timestamp,
    CASE
        WHEN as_integer IS NOT NULL THEN 'integer'
        WHEN as_double IS NOT NULL THEN 'double'
        WHEN as_boolean IS NOT NULL THEN 'boolean'
        WHEN as_date IS NOT NULL THEN 'date'
        WHEN as_timestamp IS NOT NULL THEN 'timestamp'
        WHEN text IS NULL OR text = '' THEN 'missing'
        ELSE 'text'
    END AS kind,
    coalesce(as_integer::VARCHAR, text, 'n/a') AS shown
FROM shaped
