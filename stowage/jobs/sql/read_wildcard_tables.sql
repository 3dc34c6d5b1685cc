SELECT delivery, state_name, count(*) AS reports, max(report_date) AS last_date,
    sum(probable_cases)::BIGINT AS probable_cases
FROM (
    SELECT 'cases' AS delivery, * FROM county_cases
    UNION ALL BY NAME
    SELECT 'revisions' AS delivery, * FROM county_revisions
)
GROUP BY delivery, state_name
