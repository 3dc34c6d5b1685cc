SELECT word, sum(word_count)::BIGINT AS total_count
FROM corpus_words
WHERE word_count > 0 AND NOT contains(word, '''')
GROUP BY word
