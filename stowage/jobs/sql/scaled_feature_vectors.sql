SELECT
    question_id,
    coalesce((s - min(s) OVER ()) / nullif(max(s) OVER () - min(s) OVER (), 0), 0.5) AS score_scaled,
    coalesce((v - min(v) OVER ()) / nullif(max(v) OVER () - min(v) OVER (), 0), 0.5) AS views_scaled
FROM (SELECT question_id, score::HUGEINT AS s, view_count::HUGEINT AS v FROM questions)
WHERE s IS NOT NULL AND v IS NOT NULL
