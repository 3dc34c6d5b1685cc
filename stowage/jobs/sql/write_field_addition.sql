SELECT * FROM county_cases UNION ALL BY NAME SELECT * FROM county_revisions
