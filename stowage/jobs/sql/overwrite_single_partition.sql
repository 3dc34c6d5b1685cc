SELECT * FROM county_cases WHERE report_date IS DISTINCT FROM DATE '2021-02-15'
UNION ALL
SELECT * EXCLUDE (probable_cases, revision)
FROM county_revisions
WHERE report_date = DATE '2021-02-15'
