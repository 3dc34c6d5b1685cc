SELECT
    report_date,
    state_name,
    county,
    c.confirmed_cases AS old_cases,
    r.confirmed_cases AS new_cases,
    CASE
        WHEN r.present IS NULL THEN 'only_reported'
        WHEN c.present IS NULL THEN 'only_revised'
        WHEN c.confirmed_cases IS NOT DISTINCT FROM r.confirmed_cases THEN 'same'
        ELSE 'changed'
    END AS status
FROM (SELECT *, true AS present FROM county_cases) c
FULL JOIN (SELECT *, true AS present FROM county_revisions) r
    USING (report_date, state_name, county)
