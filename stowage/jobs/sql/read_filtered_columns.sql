SELECT word_count, word
FROM corpus_words
WHERE (word_count = 1 OR corpus_date = 0) AND length(word) <= 6
