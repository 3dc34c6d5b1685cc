SELECT unnest(['view', 'materialized_view']) AS view_kind, corpus
FROM corpus_words
WHERE word = 'spark'
