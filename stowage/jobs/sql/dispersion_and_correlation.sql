SELECT
    state_name,
    count(confirmed_cases) AS n,
    var_pop(confirmed_cases) AS pop_variance,
    var_samp(confirmed_cases) AS sample_variance,
    stddev_pop(confirmed_cases) AS pop_deviation,
    stddev_samp(confirmed_cases) AS sample_deviation,
    count(*) FILTER (confirmed_cases IS NOT NULL AND deaths IS NOT NULL) AS pairs,
    covar_pop(confirmed_cases, deaths) AS pop_covariance,
    covar_samp(confirmed_cases, deaths) AS sample_covariance,
    nullif(corr(confirmed_cases, deaths), 'NaN'::DOUBLE) AS correlation
FROM county_cases
GROUP BY state_name
