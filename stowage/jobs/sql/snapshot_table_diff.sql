WITH both_sides AS (
    SELECT *, true AS in_snapshot FROM county_cases
    UNION ALL
    SELECT c.*, false FROM county_cases c ANTI JOIN county_revisions USING (report_date)
    UNION ALL
    SELECT * EXCLUDE (probable_cases, revision), false FROM county_revisions
)
SELECT
    * EXCLUDE (in_snapshot),
    count(*) FILTER (in_snapshot) AS snapshot_copies,
    count(*) FILTER (NOT in_snapshot) AS current_copies
FROM both_sides
GROUP BY ALL
HAVING snapshot_copies <> current_copies
