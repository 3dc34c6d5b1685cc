SELECT
    CASE grouping(state_name, county) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'date' END
        AS grouped_by,
    state_name,
    county,
    report_date,
    count(*) AS reports,
    count(deaths) AS death_reports,
    max(confirmed_cases) AS peak_cases
FROM county_cases
GROUP BY GROUPING SETS ((state_name), (state_name, county), (report_date))
