SELECT DISTINCT ON (state_name, county, report_date)
    state_name,
    county,
    report_date,
    count(*) OVER seven_days AS week_rows,
    avg(confirmed_cases) OVER seven_days AS week_mean,
    max(confirmed_cases) OVER seven_days - min(confirmed_cases) OVER seven_days AS week_spread
FROM county_cases
WHERE state_name IS NOT NULL AND county IS NOT NULL AND report_date IS NOT NULL
WINDOW seven_days AS (
    PARTITION BY state_name, county ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING
)
