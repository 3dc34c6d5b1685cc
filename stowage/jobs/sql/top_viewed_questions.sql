WITH most_viewed AS (
    SELECT
        question_id,
        view_count,
        creation_date,
        row_number() OVER (ORDER BY view_count DESC NULLS LAST, question_id)::INTEGER AS view_place
    FROM questions
    QUALIFY view_place <= 100
)
SELECT *, row_number() OVER (ORDER BY creation_date NULLS FIRST, question_id)::INTEGER AS age_place
FROM most_viewed
