SELECT c.*
FROM county_cases c
ANTI JOIN county_revisions r
    ON date_trunc('month', c.report_date) = date_trunc('month', r.report_date)
UNION ALL
SELECT * EXCLUDE (probable_cases, revision) FROM county_revisions
