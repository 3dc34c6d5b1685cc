WITH texts AS (
    SELECT 0 AS place, county AS text FROM county_cases
    UNION SELECT 1, state_name FROM county_cases
    UNION SELECT 2, county_code FROM county_cases
), indicators AS (
    SELECT *, row_number() OVER (ORDER BY place, text) - 1 AS number
    FROM texts
    WHERE text IS NOT NULL
)
SELECT
    report_date,
    confirmed_cases,
    deaths,
    [n FOR n IN [a.number, b.number, c.number] IF n IS NOT NULL] AS ones,
    (SELECT count(*) FROM indicators) AS width
FROM county_cases
LEFT JOIN indicators a ON a.place = 0 AND a.text = county
LEFT JOIN indicators b ON b.place = 1 AND b.text = state_name
LEFT JOIN indicators c ON c.place = 2 AND c.text = county_code
