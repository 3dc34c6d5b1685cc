SELECT
    attempt,
    target,
    outcome,
    kept * (SELECT count(*) FROM county_cases)
        + added * (SELECT count(*) FROM county_revisions) AS row_count
FROM (VALUES
    ('error_if_exists', 'existing', 'refused', 1, 0),
    ('error_if_exists', 'missing', 'written', 0, 1),
    ('ignore', 'existing', 'skipped', 1, 0),
    ('ignore', 'missing', 'written', 0, 1),
    ('append_never_create', 'existing', 'written', 1, 1),
    ('append_never_create', 'missing', 'refused', NULL, NULL),
    ('append_empty', 'existing', 'written', 1, 0),
    ('append_empty', 'missing', 'written', 0, 0)
) AS attempts(attempt, target, outcome, kept, added)
