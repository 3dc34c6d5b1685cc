SELECT
    word,
    sum(word_count)::BIGINT AS total_count,
    (SELECT count(*) FROM corpus_words) AS source_rows
FROM corpus_words
WHERE word = 'spark'
GROUP BY word
