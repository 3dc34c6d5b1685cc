SELECT unnest(['default', 'custom']) AS namespace_kind, id, data
FROM (SELECT question_id AS id, title AS data FROM questions UNION ALL SELECT 1, 'one')
