SELECT word, sum(word_count)::BIGINT AS total_count
FROM corpus_words
WHERE word = 'spark' AND word_count > 0
GROUP BY word
