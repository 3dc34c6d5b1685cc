SELECT word, sum(word_count)::BIGINT AS word_count FROM corpus_words GROUP BY word
