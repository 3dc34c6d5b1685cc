-- The row without a word counts nowhere, but lists the predicates even for an empty table.
WITH tested AS (
    SELECT word, unnest(map_entries(MAP {
        'eq': word_count = 4,
        'gt': word_count > 3,
        'ge': word_count >= 2,
        'lt': word_count < 3,
        'le': word_count <= 5,
        'in': word_count IN (8, 9),
        'not_in': word_count NOT IN (8, 9),
        'is_null': word_count IS NULL,
        'not_null': word_count IS NOT NULL,
        'and': word_count = 4 AND corpus = 'gatheredverse',
        'or': word_count = 4 OR corpus > 'gatheredverse',
        'starts': starts_with(corpus, 'king'),
        'ends': ends_with(corpus, 'king'),
        'contains': contains(corpus, 'king')
    })) AS test
    FROM (FROM corpus_words UNION ALL BY NAME SELECT NULL AS word)
)
SELECT
    test.key AS predicate,
    count(word) FILTER (test.value) AS row_count,
    coalesce((list(DISTINCT word ORDER BY word) FILTER (test.value AND word IS NOT NULL))[1:3], [])
        AS first_words
FROM tested
GROUP BY ALL
