SELECT
    *,
    row_number() OVER (PARTITION BY corpus ORDER BY total DESC, word) AS place,
    rank() OVER by_total AS tied_rank,
    dense_rank() OVER by_total AS gapless_rank,
    percent_rank() OVER by_total AS rank_fraction,
    total / nullif(sum(total) OVER (PARTITION BY corpus), 0) AS share
FROM (SELECT corpus, word, sum(word_count)::BIGINT AS total FROM corpus_words GROUP BY ALL)
WINDOW by_total AS (PARTITION BY corpus ORDER BY total DESC)
