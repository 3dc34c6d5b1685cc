SELECT
    state_name,
    coalesce(sum(confirmed_cases), 0)::BIGINT AS confirmed_cases,
    coalesce(sum(deaths), 0)::BIGINT AS deaths,
    coalesce(sum(deaths), 0) / nullif(sum(confirmed_cases), 0) AS death_rate
FROM county_cases
WHERE state_name IS NOT NULL
GROUP BY state_name
