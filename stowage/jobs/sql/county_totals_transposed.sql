WITH totals AS (
    SELECT
        row_number() OVER (ORDER BY state_name, county) AS column_no,
        state_name,
        county,
        coalesce(sum(confirmed_cases), 0)::BIGINT AS cases,
        coalesce(sum(deaths), 0)::BIGINT AS deaths
    FROM county_cases
    WHERE state_name IS NOT NULL AND county IS NOT NULL
    GROUP BY state_name, county
)
SELECT 'confirmed_cases' AS measure, column_no, state_name, county, cases AS total FROM totals
UNION ALL
SELECT 'deaths', column_no, state_name, county, deaths FROM totals
