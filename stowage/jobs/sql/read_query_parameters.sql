SELECT unnest(['named', 'positional']) AS style, word, word_count
FROM corpus_words
WHERE corpus = 'gatheredverse' AND word_count >= 250
